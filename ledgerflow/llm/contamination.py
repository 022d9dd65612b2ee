"""Benchmark passages in training documents, found with an FM-index of every shard.

A shard is a run of up to 4,000 documents of one partition. Its words become a sequence of symbols, one for each
word that the benchmark uses; every other word can only end a match and becomes a separator,
as do the ends of documents. The shard's FM-index (wavelet-matrix ranks over the
Burrows-Wheeler transform, sampled suffix positions) answers all benchmark windows at once by
backward search. Nothing is shuffled, and a passage that many documents share costs no more
than its occurrences.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import byte_values, numbered, slices, stored

# Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32
                   for b in range(256))
SAMPLE_EVERY = 8
SHARD_ROWS = 4_000
SPANS = "array<struct<first: int, end: int>>"
FOUND = f"struct<n_words: long, n_hit: long, items: array<string>, spans: {SPANS}>"
# What an item counts for in a block beside its text.
ITEM_BYTES = 64


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; every separator (0) differs from all others.

    Only suffixes that still tie are sorted again, so repeated passages alone cost more rounds.
    """
    n = len(symbols)
    separators = symbols == 0
    value = symbols.astype(np.int64) + int(separators.sum())
    value[separators] = np.arange(int(separators.sum()))
    order = np.argsort(value, kind="stable")
    sorted_values = value[order]
    rank = np.empty(n, dtype=np.int64)
    heads = np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    reach = 1
    while True:
        counts = np.bincount(rank, minlength=n)
        tied = np.flatnonzero(counts[rank] > 1)
        if not len(tied):
            break
        key = rank[tied] * n + rank[tied + reach]
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        group = rank[tied]
        places = np.arange(len(tied))
        group_start = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), places, 0))
        key_start = np.maximum.accumulate(np.where(np.concatenate([[True], key[1:] != key[:-1]]), places, 0))
        rank[tied] = group + key_start - group_start
        reach *= 2
    order[rank] = np.arange(n)
    return order


class FMIndex:
    """Backward search and location of symbol sequences; symbol 0 separates and never matches."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        order = suffix_order(symbols)
        self.size = len(symbols)
        last = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        self.levels = []
        for bit in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), self.size - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        # A walk back from a match stays between two separators, so their first symbols are sampled too.
        sampled = (order % SAMPLE_EVERY == 0) | (symbols[order - 1] == 0)
        self.sampled = sampled
        self.before = np.cumsum(sampled) - sampled
        self.positions = order[sampled]
        self.first = self.rank(np.arange(alphabet), np.zeros(alphabet, dtype=np.int64), whole=True)

    def rank(self, symbol: np.ndarray, place: np.ndarray, whole: bool = False) -> np.ndarray:
        """Occurrences of each symbol before each place (``whole``: their offset in the last level)."""
        for bit, ones, zeros in self.levels:
            set_bit = (symbol >> bit & 1).astype(bool)
            place = np.where(set_bit, zeros + ones[place], place - ones[place])
        return place if whole else place - self.first[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) of the rows of ``patterns``, all of the same length."""
        low, high = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), self.size, dtype=np.int64)
        live = np.arange(len(patterns))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[live, column]
            low[live] = self.smaller[symbol] + self.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the nearest sampled one and add the steps."""
        places, found, steps = places.copy(), np.empty(len(places), dtype=np.int64), 0
        open_ = np.arange(len(places))
        while len(open_):
            at = places[open_]
            done = self.sampled[at]
            found[open_[done]] = self.positions[self.before[at[done]]] + steps
            open_, at = open_[~done], at[~done]
            symbol, place = np.zeros(len(at), dtype=np.int64), at
            for bit, ones, zeros in self.levels:
                set_bit = ones[place + 1] > ones[place]
                symbol |= set_bit.astype(np.int64) << bit
                place = np.where(set_bit, zeros + ones[place], place - ones[place])
            places[open_] = self.smaller[symbol] + place - self.first[symbol]
            steps += 1
        return found


@dataclass
class Windows:
    """The benchmark's windows by length, with the items each belongs to."""

    symbols: dict[bytes, int]
    patterns: list[tuple[np.ndarray, list[list[str | None]]]]


def benchmark_windows(items: list[tuple[str | None, bytes]], width: int) -> Windows:
    """Every run of ``width`` words of an item; an item with fewer words, but some, is one window."""
    symbols: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set] = {}
    for item, text in items:
        ids = [symbols.setdefault(word, len(symbols) + 1) for word in words_of(text)]
        for start in range(max(1, len(ids) - width + 1) if ids else 0):
            owners.setdefault(tuple(ids[start:start + width]), set()).add(item)
    return Windows(symbols, [(np.array(list(same), dtype=np.int64), [list(owners[window]) for window in same])
                             for _, group in itertools.groupby(sorted(owners, key=len), len) for same in [list(group)]])


def occurrences(words: np.ndarray, ends: np.ndarray, windows: Windows) -> tuple[np.ndarray, dict[int, set]]:
    """Which words of a shard lie in a window's occurrence, and the items found in each document.

    ``words`` holds the shard's symbols, 0 for words unknown to the benchmark; ``ends`` the
    documents' ends. Runs of known words that are shorter than the shortest window can't hold
    one and stay out of the index.
    """
    hit, items = np.zeros(len(words), dtype=bool), {}
    shortest = min((patterns.shape[1] for patterns, _ in windows.patterns), default=0)
    known = words != 0
    breaks = np.unique(np.concatenate([[0], np.flatnonzero(~known), np.flatnonzero(~known) + 1, ends]))
    lengths = np.diff(np.append(breaks, len(words)))
    breaks, lengths = breaks[lengths > 0], lengths[lengths > 0]
    kept = (lengths >= max(1, shortest)) & known[breaks] if shortest and len(breaks) else np.zeros(0, dtype=bool)
    if not kept.any():
        return hit, items
    breaks, lengths = breaks[kept], lengths[kept]
    # One separator follows each kept run.
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    where = np.arange(offsets[-1]) + np.repeat(breaks - offsets[:-1], lengths + 1)
    symbols = words[np.minimum(where, len(words) - 1)]
    symbols[offsets[1:] - 1] = 0
    index = FMIndex(symbols, len(windows.symbols) + 1)
    cover = np.zeros(len(symbols) + 1, dtype=np.int64)
    for patterns, owners in windows.patterns:
        low, high = index.search(patterns)
        found = np.flatnonzero(high > low)
        if not len(found):
            continue
        counts = (high - low)[found]
        places = np.arange(counts.sum()) + np.repeat(low[found] - np.cumsum(counts) + counts, counts)
        starts = index.locate(places)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + patterns.shape[1], -1)
        docs = np.searchsorted(ends, where[starts], side="right")
        for doc, window in np.unique(np.column_stack([docs, np.repeat(found, counts)]), axis=0).tolist():
            items.setdefault(doc, set()).update(owners[window])
    hit[where[np.flatnonzero(np.cumsum(cover[:-1]) > 0)]] = True
    return hit, items


def window_search(spark: SparkSession, items: list[tuple[str | None, str]], width: int):
    """A column function from text to the passages of ``items`` (id, text) that it holds, as ``FOUND``."""
    shared = spark.sparkContext.broadcast([(item, text.encode()) for item, text in items])

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = benchmark_windows(shared.value, width)
        for batch in slices(batches, SHARD_ROWS):
            symbols = [np.fromiter(map(windows.symbols.get, words, itertools.repeat(0)), np.int32, len(words))
                       for words in map(words_of, byte_values(batch))]
            counts = np.array([len(s) for s in symbols], dtype=np.int64)
            yield result(counts, *occurrences(np.concatenate([np.zeros(0, np.int32), *symbols]), np.cumsum(counts), windows))

    def result(counts: np.ndarray, hit: np.ndarray, items: dict[int, set]) -> pa.Array:
        ends = np.cumsum(counts)
        first = ends - counts
        docs = np.searchsorted(ends, np.flatnonzero(hit), side="right")
        spans: list[list] = [[] for _ in counts]
        for doc in np.unique(docs).tolist():
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[first[doc]:ends[doc]], [0]])))
            spans[doc] = [{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
        names = [sorted(items.get(doc, set()) - {None}) for doc in range(len(counts))]
        return pa.StructArray.from_arrays(
            [pa.array(counts), pa.array(np.bincount(docs, minlength=len(counts)).astype(np.int64)),
             pa.array(names, pa.list_(pa.string())),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))],
            names=["n_words", "n_hit", "items", "spans"])

    return search


def merged_spans(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """The runs of words that overlapping or touching spans cover, in order."""
    runs: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda span: span["first"]):
        if runs and span["first"] <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], span["end"])
        else:
            runs.append({"first": span["first"], "end": span["end"]})
    return runs


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, block_bytes: int = 4 << 20) -> DataFrame:
    """The benchmark passages that each document holds: ``row`` (the input row whole) and ``found``.

    ``found`` is ``struct<n_words, n_hit, items, spans>``: the document's words, those inside an
    occurrence of a window, the sorted ids (as text) of the items with occurring windows, and the
    merged runs of hit words to remove, as word numbers ``[first, end)``. ``docs`` has ``text``,
    ``benchmark`` has ``item_id`` and ``text``. Null texts have no words. A passage of an item
    without id marks words but no item.

    A benchmark of up to ``block_bytes`` is broadcast, and the documents are read once. A larger
    one is dealt into blocks of about that size; one block after another is broadcast and searched
    for in all documents, and the findings are merged. Only a single item above that size makes
    a larger block.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text <> ''")
    size = items.agg(F.sum(F.octet_length("text") + ITEM_BYTES)).first()[0] or 0
    blocks = size // block_bytes + 1
    if blocks == 1:
        search = window_search(spark, [tuple(row) for row in items.collect()], width)
        return docs.select(F.struct("*").alias("row"), search("text").alias("found"))

    dealt = stored(items.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
                   .sortWithinPartitions("block"), "benchmark-blocks")
    searched = numbered(docs)
    parts = []
    for block in range(blocks):
        rows = dealt.where(F.col("block") == block).select("item_id", "text").collect()
        search = window_search(spark, [tuple(row) for row in rows], width)
        parts.append(stored(searched.select("row_id", search("row.text").alias("found")), "searched"))
    merge = F.udf(merged_spans, SPANS, useArrow=True)
    found = (functools.reduce(DataFrame.unionAll, parts).groupBy("row_id")
             .agg(F.max("found.n_words").alias("n_words"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
                  F.flatten(F.collect_list("found.spans")).alias("spans"))
             .withColumn("spans", F.when(F.size("spans") > 1, merge("spans")).otherwise(F.col("spans"))))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return (searched.join(found, "row_id")
            .select("row", F.struct("n_words", n_hit.alias("n_hit"), "items", "spans").alias("found")))
