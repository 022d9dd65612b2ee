"""Spelling variants: words that differ by one letter, and the common word each of them stands for.

All words are put into two tries, one read forwards and one backwards, whose nodes are numbered. A word
cut at some place is then a pair of numbers, the node of what comes before and the node of what
comes after. Two words differ in one letter exactly if they give the same pair when each skips that
letter; one has a letter more exactly if it gives the same pair as the other when it alone skips it.
So neighbours meet in an exact join on two integers, whatever their length.

Each word that skips a letter is one row, so a pair is shared by no more words than there are letters, and
these are counted and ranked, not paired with each other.

Words are compared as they are given. Null texts have no words; empty tables give no rows; repeated
rows count each time; other columns don't matter.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerflow.llm.common import byte_values, stored

# Letters of the strings that separate the parts of a trie.
SPLIT_LETTERS = 16
# Numbers available to the nodes of one part.
PART_NODES = 1 << 40
# Bytes of distinct words that a task counts before it passes them on.
HELD_BYTES = 64_000_000

_LETTER_RUN = re.compile("[a-zÀ-ÿ]+")
TYPO_ONE_IN = 97


def with_typo(run: str, draw: int) -> str:
    """``run`` without one letter if ``draw`` is a multiple of ``TYPO_ONE_IN``."""
    if draw % TYPO_ONE_IN:
        return run
    at = draw % len(run)
    return run[:at] + run[at + 1:]


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the letter runs of texts, A-Z in lower case.

    One run in ``TYPO_ONE_IN``, chosen by a checksum of document and run, loses a letter, so that a
    corpus without typing errors has some whose right spelling is known.
    """
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())],
                                           ["word", "n"])
        counts.clear()
        return batch

    held = 0
    for batch in batches:
        for doc, text in zip(batch.column("doc").to_pylist(), byte_values(batch.column("text"))):
            seed = zlib.crc32(f"{doc or ''}:".encode())
            found = Counter(_LETTER_RUN.findall(text.lower().decode()))
            for run, n in found.items():
                draw = zlib.crc32(run.encode(), seed)
                counts[run if draw % TYPO_ONE_IN else with_typo(run, draw)] += n
            held += len(text)
            if held + 100 * len(counts) > HELD_BYTES:
                yield rows()
                held = 0
    yield rows()


def letter_runs(docs: DataFrame) -> DataFrame:
    """How often each letter run occurs in ``docs`` (``doc_id``, ``text``): ``word``, ``n``."""
    return (docs.select(F.col("doc_id").cast("string").alias("doc"), "text").mapInArrow(count_runs, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def with_nodes(words: DataFrame, text: str, nodes: str) -> DataFrame:
    """``words`` with the trie nodes that their distinct strings ``text`` pass, from the root to their end.

    The strings are dealt to parts by ranges. A string that separates two parts passes every node that
    both have, so those nodes are numbered from the separators, the others within their part.
    ``place`` orders the rows by ``text``.
    """
    start = F.substring(text, 1, SPLIT_LETTERS)
    spark = words.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = words.select(text).repartitionByRange(parts, text).groupBy(F.spark_partition_id()).agg(F.min(start))
    separators = sorted({row[1] for row in lowest.collect()})
    shared = {prefix: number for number, prefix in enumerate(sorted({s[:i] for s in ["", *separators] for i in range(len(s) + 1)}))}
    kept = words.columns
    schema = StructType([*words.schema, StructField(nodes, ArrayType(LongType())), StructField("place", LongType())])
    names = schema.names

    @F.arrow_udf("int")
    def part_of(strings: pa.Array) -> pa.Array:
        return pa.array([bisect_right(separators, string) for string in strings.to_pylist()], pa.int32())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, path, next_node, place = -1, "", [], 0, 0
        for batch in batches:
            paths, places = [], []
            for mine, string in zip(batch.column("_part").to_pylist(), batch.column(text).to_pylist()):
                if mine != part:
                    part, before, path = mine, "", [shared[""]]
                    next_node = place = (part + 1) * PART_NODES
                same = next((i for i, (a, b) in enumerate(zip(before, string)) if a != b), min(len(before), len(string)))
                del path[same + 1:]
                for end in range(same + 1, len(string) + 1):
                    node = shared.get(string[:end]) if end <= SPLIT_LETTERS else None
                    if node is None:
                        node, next_node = next_node, next_node + 1
                    path.append(node)
                before, place = string, place + 1
                paths.append(np.array(path))
                places.append(place)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(paths, pa.list_(pa.int64())),
                                              pa.array(places, pa.int64())], names)

    return (words.withColumn("_part", part_of(text)).repartition("_part").sortWithinPartitions("_part", text)
            .mapInArrow(number, schema))


def node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The (prefix node, suffix node) pairs of words: cut between letters, and with one letter skipped.

    ``kind`` is 0 for a word cut but whole, 1 for a skipped letter, 2 for one that equals the letter
    after it: skipping either leaves the same word, so only one of them stands for the shorter word.
    """
    for batch in batches:
        befores, afters, kinds, sizes = [], [], [], []
        for word, before, after in zip(batch.column("word").to_pylist(), batch.column("before"), batch.column("after")):
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
            before, after = before.values.to_numpy(), after.values.to_numpy()[::-1]
            befores += before, before[:-1]
            afters += after, after[1:]
            kinds += np.zeros(len(before), np.int8), 1 + (letters[1:] == letters[:-1]).astype(np.int8), [1][:len(letters)]
            sizes.append(2 * len(letters) + 1)
        repeated = (np.repeat(batch.column(c).to_numpy(), sizes) for c in ("number", "n"))
        if sizes:
            columns = [np.concatenate(befores), np.concatenate(afters), np.concatenate(kinds).astype(np.int8), *repeated]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["before", "after", "kind", "number", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """For every word with neighbours: how many, and the most frequent (``n_near``, ``best.n``, ``best.number``).

    ``words`` has ``word``, ``n``, its ``number`` in the order of the words, and the nodes ``before``
    and ``after``.
    """
    pairs = words.select("word", "number", "n", "before", "after").mapInArrow(
        node_pairs, "before long, after long, kind byte, number long, n long")
    mine = F.struct("n", (-F.col("number")).alias("number"))  # of equals the first word is the greatest
    skips, whole, shorter = F.col("kind") > 0, F.col("kind") == 0, F.col("kind") == 1
    key = Window.partitionBy("before", "after")
    ranked = key.orderBy(F.desc(skips), F.desc("n"), "number")
    rival = F.when(F.row_number().over(ranked) > 1, F.first(mine).over(ranked)).when(
        F.lead(skips).over(ranked), F.lead(mine).over(ranked))
    met = pairs.select(
        "number", F.when(whole, F.count(F.when(shorter, 1)).over(key))
        .otherwise(F.count(F.when(skips, 1)).over(key) - 1 + F.when(shorter, F.count(F.when(whole, 1)).over(key)).otherwise(0))
        .alias("met"),
        F.when(whole, F.max(F.when(shorter, mine)).over(key))
        .otherwise(F.greatest(rival, F.when(shorter, F.max(F.when(whole, mine)).over(key)))).alias("best"))
    return (met.where("met > 0").groupBy("number").agg(F.sum("met").alias("n_near"), F.max("best").alias("best"))
            .select("number", "n_near", F.struct(F.col("best.n").alias("n"), (-F.col("best.number")).alias("number")).alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``number`` to the end of its chain: ``number``, ``root``.

    Every round doubles the steps taken. A form is at least twice as frequent as its word, so a chain
    has fewer than 64 steps.
    """
    steps = stored(forms.select("number", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("number").alias("root"), F.col("root").alias("beyond"))
        further = stored(steps.join(onward, "root", "left").select("number", F.coalesce("beyond", "root").alias("root"),
                                                                   F.col("beyond").isNotNull().alias("moved")), "forms")
        steps = further.select("number", "root")
        if further.where("moved").isEmpty():
            return steps


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """The spelling that each distinct word of ``words`` (``word``, ``n``) stands for.

    Words are near if they differ by one inserted, deleted or replaced letter. ``form`` is the most frequent
    near word (of equals the first), if it occurs at least ``times`` (two or more) as often, ``form_n`` its
    count; ``root`` is the end of the chain of forms, the word itself if it has none; ``n_near`` counts the near words.
    """
    words = stored(words.select("word", "n"), "words")
    forward = with_nodes(words, "word", "before").withColumnRenamed("place", "number")
    both = stored(with_nodes(forward.withColumn("reversed", F.reverse("word")), "reversed", "after"), "nodes")
    near = stored(near_words(both), "near")
    formed = near.join(both.select("number", "n"), "number").where(F.col("best.n") >= times * F.col("n"))
    roots = last_forms(formed.select("number", F.col("best.number").alias("form")))
    spelled = both.select("number", "word", "n")

    def name(column: str) -> DataFrame:
        return spelled.select(F.col("number").alias(f"{column}_number"), F.col("word").alias(column))

    chains = formed.select("number", F.col("best.number").alias("form_number"), F.col("best.n").alias("form_n")).join(
        roots.withColumnRenamed("root", "root_number"), "number").join(name("form"), "form_number").join(name("root"), "root_number")
    return (spelled.join(near.select("number", "n_near"), "number", "left")
            .join(chains.select("number", "form", "root", "form_n"), "number", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
