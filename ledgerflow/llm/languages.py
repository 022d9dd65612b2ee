"""Language identification with hyperdimensional profiles.

Every letter has a long random vector of plus and minus ones. Three letters in a row are bound into
one vector: the product of their vectors, each rotated by its place. A text is the sum of the vectors
of all its letter triples, a language the sum over all its texts, and a text belongs to the language
whose vector is closest to its own by cosine. Words are padded with blanks; case, digits and
punctuation don't count.

A null text and one without any letter are ``UNKNOWN`` with score 0; every text is when there are no
labelled ones. Rows with a null language teach nothing; repeated rows count each time. Other columns
don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import slices

UNKNOWN = "und"
DIMENSIONS = 1_024
# Letter triples whose vectors are held at a time.
HELD_TRIPLES = 16_384

_BITS = 21  # of a code point


def letter_vector(letter: int) -> np.ndarray:
    """The vector of a code point, the same in every process."""
    return np.random.default_rng(letter).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def triple_vectors(triples: np.ndarray) -> np.ndarray:
    """The bound vectors of letter triples, one in each row."""
    places = [triples >> 2 * _BITS, triples >> _BITS & (1 << _BITS) - 1, triples & (1 << _BITS) - 1]
    bound = np.ones((len(triples), DIMENSIONS), np.int8)
    for turn, letters in enumerate(reversed(places)):
        distinct, row = np.unique(letters, return_inverse=True)
        bound *= np.array([np.roll(letter_vector(letter), turn) for letter in distinct.tolist()], np.int8).reshape(
            -1, DIMENSIONS)[row]
    return bound


@cache
def letters_or_blanks() -> np.ndarray:
    """For every code point itself if it is a letter, else a blank."""
    every = np.arange(0x110000, dtype=np.uint32)
    text = every.tobytes().decode("utf-32-le", "surrogatepass")
    return np.frombuffer(regex.sub(r"\P{L}", " ", text).encode("utf-32-le"), np.uint32).astype(np.int64)


def letter_triples(text: str | None) -> np.ndarray:
    """All letter triples of a text as numbers; none if it has no letter."""
    padded = f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass")
    codes = letters_or_blanks()[np.frombuffer(padded, np.uint32)]
    blank = codes == ord(" ")
    codes = codes[np.append(True, ~(blank[1:] & blank[:-1]))]
    return codes[:-2] << 2 * _BITS | codes[1:-1] << _BITS | codes[2:]


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The vector of every text, zero for texts without letters."""
    counted = [np.unique(letter_triples(text), return_counts=True) for text in texts]
    triples = np.unique(np.concatenate([found for found, _ in counted]))
    vectors = np.zeros((len(texts), DIMENSIONS))
    for at in range(0, len(triples), HELD_TRIPLES):
        held = triples[at:at + HELD_TRIPLES]
        bound = triple_vectors(held).astype(np.float32)
        for row, (found, n) in enumerate(counted):
            first, last = np.searchsorted(found, [held[0], held[-1] + 1])
            if first < last:
                vectors[row] += n[first:last].astype(np.float32) @ bound[np.searchsorted(held, found[first:last])]
    return vectors


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the text vectors of each language among the rows of a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            mine = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            for part in slices(iter([mine])):
                triples, n = np.unique(np.concatenate([letter_triples(text) for text in part.to_pylist()]), return_counts=True)
                total = sums.setdefault(lang, np.zeros(DIMENSIONS, np.int64))
                for at in range(0, len(triples), HELD_TRIPLES):
                    held = slice(at, at + HELD_TRIPLES)
                    total += (n[held].astype(np.float64) @ triple_vectors(triples[held])).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), pa.array(map(list, sums.values()), pa.list_(pa.int64()))],
                                     ["lang", "vector"])


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for every language in ``labelled`` (columns ``text`` and ``lang``), learnt from all its rows.

    The result has ``DIMENSIONS`` numbers per language, whatever the size of the corpus.
    """
    sums = (labelled.where("lang IS NOT NULL").select("lang", "text").mapInArrow(add_up, "lang string, vector array<long>")
            .select("lang", F.posexplode("vector").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).toArrow().to_pandas())
    vectors = {lang: rows.sort_values("place")["value"].to_numpy(np.float64) for lang, rows in sums.groupby("lang")}
    return {lang: vector / np.linalg.norm(vector) for lang, vector in vectors.items() if vector.any()}


def language_of(spark: SparkSession, profiles: dict[str, np.ndarray]):
    """A column function from text to its ``lang`` and ``score``: the cosine with its profile, at least 0.

    Equally close languages are decided by name.
    """
    profiles = profiles or {UNKNOWN: np.zeros(DIMENSIONS)}
    names = sorted(profiles)
    shared = spark.sparkContext.broadcast(np.array([profiles[name] for name in names]))

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in slices(batches):
            vectors = text_vectors(part.to_pylist() or [None])[:len(part)]
            lengths = np.linalg.norm(vectors, axis=1)
            known = lengths > 0
            closeness = np.zeros((len(part), len(names)))
            closeness[known] = vectors[known] @ shared.value.T / lengths[known, None]
            best = closeness.argmax(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array([names[i] if ok else UNKNOWN for i, ok in zip(best, known)], pa.string()),
                 pa.array(np.clip(closeness.max(axis=1), 0, 1))], ["lang", "score"])

    return predict
