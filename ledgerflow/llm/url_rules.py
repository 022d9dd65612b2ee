"""URL allow and block rules: a blocked Bloom filter in front of an exact hash join.

A rule names a host and the start of a path; it fits that host, all its subdomains and every
path that begins with the rule's. For one URL the rules that could fit are few: one for each
enclosing domain and each path length that occurs in the rules. The filter drops nearly all of
these keys where the URLs are read, and the join with the rules removes its false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LANES = 6  # each takes five bits of the low half of a key's hash


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), CAPITALS, SMALL), F.regexp_extract(text, pattern, 2)


class BlockedBloom:
    """Blocks of six 32-bit lanes; a key sets one bit in every lane of one block."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @staticmethod
    def build(keys: DataFrame, max_blocks: int = 1 << 20) -> "BlockedBloom":
        """The filter of the text column ``key``, merged by Spark.

        A block holds about 16 keys. The filter never exceeds ``max_blocks`` (48 MB by default);
        beyond that it passes more keys to the exact join, which stays right.
        """
        count = min(max_blocks, keys.count() // 16 + 1)
        lanes = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(h, {5 * i}) & 31 as int)) l{i}") for i in range(LANES)]
        rows = (keys.select(F.xxhash64("key").alias("h"))
                .select(F.pmod(F.shiftrightunsigned("h", 32), F.lit(count)).alias("block"), *lanes)
                .groupBy("block").agg(*(F.bit_or(f"l{i}") for i in range(LANES))).collect())
        blocks = np.zeros((count, LANES), dtype=np.uint64)
        for row in rows:
            blocks[row[0]] = row[1:]
        return BlockedBloom(blocks)

    def may_hold(self, keys: list[str]) -> np.ndarray:
        hashes = np.array([xxhash.xxh64_intdigest(key.encode(), 42) for key in keys], dtype=np.uint64)
        block = self.blocks[(hashes >> np.uint64(32)) % np.uint64(len(self.blocks))]
        bits = hashes[:, None] >> np.arange(0, 5 * LANES, 5, dtype=np.uint64) & np.uint64(31)
        return (block >> bits & np.uint64(1) == 1).all(axis=1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The rule that decides each row's URL: the columns ``row``, ``host``, ``path``, ``rule``, ``verdict``.

    ``row`` holds the input row whole. ``rules`` has the texts ``host`` (lower case), ``path``
    (empty or from its first slash) and ``verdict``. The longest fitting rule wins, among equally
    long ones that with the longer host, among equal ones the verdict last in the alphabet
    (block before allow). Without a fitting rule ``rule`` is null and ``verdict`` is ``default``;
    so it is for null URLs and for an empty list of rules.
    """
    keys = (rules.where((F.col("path") == "") | F.col("path").startswith("/"))
            .groupBy(F.concat("host", "path").alias("key"))
            .agg(F.max("verdict").alias("listed"), F.max(F.length("host")).alias("host_length")))
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    labels, lengths = shape[0] or 0, sorted(shape[1])
    shared = pages.sparkSession.sparkContext.broadcast(BlockedBloom.build(keys).blocks)

    @F.arrow_udf("array<string>")
    def possible(hosts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        bloom = BlockedBloom(shared.value)
        for host_batch, path_batch in hosts:
            ends, candidates = [0], []
            for host, path in zip(host_batch.to_pylist(), path_batch.to_pylist(), strict=True):
                parts = host.split(".")
                domains = [".".join(parts[i:]) for i in range(max(0, len(parts) - labels), len(parts))] if host else []
                candidates += [domain + path[:n] for domain in domains for n in lengths if n <= len(path)]
                ends.append(len(candidates))
            passed = bloom.may_hold(candidates) if candidates else np.zeros(0, dtype=bool)
            before = np.concatenate([[0], np.cumsum(passed)])
            yield pa.ListArray.from_arrays(pa.array(before[ends], pa.int32()),
                                           pa.array(np.array(candidates, dtype=object)[passed], pa.string()))

    host, path = url_parts(F.col(url))
    urls = (pages.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row"),
                         host.alias("host"), path.alias("path"))
            .withColumn("key", F.explode_outer(possible("host", "path"))))
    best = F.max(F.when(F.col("listed").isNotNull(),
                        F.struct(F.length("key").alias("length"), "host_length", "key", "listed")))
    return (urls.join(keys, "key", "left").groupBy("row_id")
            .agg(F.first("row").alias("row"), F.first("host").alias("host"), F.first("path").alias("path"),
                 best.alias("best"))
            .select("row", "host", "path", F.col("best.key").alias("rule"),
                    F.coalesce("best.listed", F.lit(default)).alias("verdict")))
