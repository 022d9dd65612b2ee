"""Phrase mining against plain counting, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import phrases
from ledgerflow.llm.phrases import DoubleArray, collocations

SCHEMA = "doc_id long, text string, lang string, w1 long, n string"


def plain(rows, min_count, top):
    """Every language's best phrases, counted and compared one by one."""
    counts, words = {}, Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", text):
            piece = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(piece)
            found.update(tuple(piece[i:i + n]) for n in range(1, 5) for i in range(len(piece) - n + 1))
    result = set()
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        rated = []
        for phrase, a in candidates.items():
            inside = any(len(q) > len(phrase) and 100 * b >= 80 * a
                         and any(q[i:i + len(phrase)] == phrase for i in range(len(q))) for q, b in candidates.items())
            score, _, l, r = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]],
                                  found[phrase[k:]]) for k in range(1, len(phrase)))
            if not inside:
                rated.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rated)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["a", "B", "c", "é", "É", "dd", "e\x1cf", "𝒳", "ö "]
    rows = [(i, "".join(rng.choice(words[:rng.randint(2, 9)]) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"])
                        for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None]), 7, "x") for i in range(120)]
    return rows + [(1, None, "en", None, None), (2, "", "xx", None, None), (3, "only once", "yy", None, None)] + rows[:9]


@pytest.mark.parametrize("trie_phrases", [1_000_000, 7])
def test_phrases_equal_plain_counting(spark, rows, monkeypatch, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    monkeypatch.setattr(phrases, "ROW_WORDS", 50)
    found = collocations(spark.createDataFrame(rows, SCHEMA), min_count=12, top=25)
    assert {tuple(row) for row in found.collect()} == plain(rows, 12, 25)


def test_texts_are_read_once_for_each_length_but_the_first(spark, rows, monkeypatch):
    lengths, build = [], DoubleArray.__init__

    def recorded(trie, wanted):
        lengths.append(wanted.shape[1])
        build(trie, wanted)

    monkeypatch.setattr(DoubleArray, "__init__", recorded)
    collocations(spark.createDataFrame(rows, SCHEMA), min_count=12)
    assert lengths == [1, 2, 3]


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_phrase_of_a_trie_is_found_where_it_stands():
    rng = np.random.default_rng(3)
    wanted = np.unique(rng.zipf(1.3, (4_000, 3)) % 900 * 11, axis=0)
    trie = DoubleArray(wanted)
    text = rng.choice(wanted.ravel(), 30_000)
    symbols = np.searchsorted(trie.keys, text)
    at, phrase = trie.ends(symbols)
    numbers = {tuple(row): i for i, row in enumerate(wanted.tolist())}
    windows = map(tuple, np.lib.stride_tricks.sliding_window_view(text, 3).tolist())
    assert dict(zip(at.tolist(), phrase.tolist())) == {i: numbers[w] for i, w in enumerate(windows) if w in numbers}
