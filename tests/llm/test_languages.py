"""Language profiles: sums against single triples, and accuracy on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerflow.llm import languages
from ledgerflow.llm.languages import DIMENSIONS, language_of, language_profiles, letter_triples, letter_vector, text_vectors

SYLLABLES = {"aa": "ka no ri to mu sha", "bb": "sch ung ein ver ß ö", "cc": "да не ст ов ри ка", "dd": "ka no ri tum us que"}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(words)).title() + ", 12!"


def plain_vector(text: str) -> np.ndarray:
    """One triple after another."""
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = f" {' '.join(words)} "
    total = np.zeros(DIMENSIONS)
    for a, b, c in zip(padded, padded[1:], padded[2:]):
        total += np.roll(letter_vector(ord(a)), 2) * np.roll(letter_vector(ord(b)), 1) * letter_vector(ord(c))
    return total


def test_text_vectors_sum_their_triples(monkeypatch):
    monkeypatch.setattr(languages, "HELD_TRIPLES", 5)
    texts = ["Hello,  hello world", "x", "Да-да 7 нет", "", None, "123 !"]
    for text, vector in zip(texts, text_vectors(texts)):
        assert np.array_equal(vector, plain_vector(text) if text and letter_triples(text).size else np.zeros(DIMENSIONS)), text


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, rng.randint(5, 60)), lang, 1) for i, lang in enumerate(list(SYLLABLES) * 100)]
    learn = spark.createDataFrame(rows[:200] + rows[:20] + [(0, "no label", None, 1), (0, None, "aa", 1), (0, "...", "ee", 1)],
                                  "id long, text string, lang string, vector long")
    profiles = language_profiles(learn)
    assert set(profiles) == set(SYLLABLES)
    predict = language_of(spark, profiles)
    found = spark.createDataFrame(rows[200:], learn.schema).select("lang", predict("text").alias("p")).collect()
    assert sum(row["lang"] == row["p"]["lang"] for row in found) >= 0.98 * len(found)
    assert all(0 < row["p"]["score"] <= 1 for row in found)


@pytest.mark.parametrize("labelled", [[], [("abc", "aa")]])
def test_texts_without_letters_are_unknown(spark, labelled):
    predict = language_of(spark, language_profiles(spark.createDataFrame(labelled, "text string, lang string")))
    rows = spark.createDataFrame([(None,), ("",), ("12 ...",), ("ABC" * 50_000,)], "text string").select(predict("text").alias("p"))
    found = [row["p"]["lang"] for row in rows.collect()]
    assert found == ["und", "und", "und", "aa" if labelled else "und"]
    assert rows.limit(0).count() == 0
