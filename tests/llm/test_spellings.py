"""Spelling variants against pairwise comparison, on words made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from ledgerflow.llm.spellings import letter_runs, spelling_forms


def near(a: str, b: str) -> bool:
    """Whether two words differ by one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(counts: dict[str, int]) -> set[tuple]:
    rows, forms = {}, {}
    for word, n in counts.items():
        around = [other for other in counts if near(word, other)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * n else None
        rows[word] = len(around)
    result = set()
    for word, form in forms.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        result.add((word, form, root, counts[word], rows[word], None if form is None else counts[form]))
    return result


def found(spark, counts: dict[str, int]) -> set[tuple]:
    rows = spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    return {tuple(row) for row in rows}


@pytest.mark.parametrize("alphabet, longest", [("ab", 7), ("aé𝒳b", 5), ("abcdefgh", 4)])
def test_forms_equal_pairwise_comparison(spark, alphabet, longest):
    rng = random.Random(longest)
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, longest))) for _ in range(400)}
    counts = {word: rng.choice([1, 2, 3, 5, 9, 20, 20, 50, 400]) for word in words}
    assert found(spark, counts) == plain(counts)


def test_long_words_with_common_beginnings(spark):
    stem = "abcdefghijklmnopqrstuvwxyz" * 2
    words = [stem, stem + "a", stem[1:], stem[:30] + "q" + stem[30:], stem[:30] + "r" + stem[31:], "x" * 20_000, "x" * 20_001]
    counts = {word: 2 ** i for i, word in enumerate(words)}
    assert found(spark, counts) == plain(counts)


def test_no_words(spark):
    assert found(spark, {}) == set()


def test_runs_are_counted_with_their_typos(spark):
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choice(["Straße", "ÉTÉ", "x", "two-part", "naïve9word", "İt"]) for _ in range(40)), "extra")
             for i in range(200)] + [(7, None, None), (None, "", None), (None, "Null", None)]
    counts: Counter = Counter()
    for doc, text, _ in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            draw = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            if draw % 97 == 0:
                run = run[:draw % len(run)] + run[draw % len(run) + 1:]
            counts[run] += 1
    rows = letter_runs(spark.createDataFrame(texts, "doc_id long, text string, n string")).collect()
    assert {row["word"]: row["n"] for row in rows} == dict(counts)
