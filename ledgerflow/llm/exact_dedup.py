"""Exact duplicates through an extendible-hash index on shared files.

The index maps the hash of a normalised text to the row that stays. A directory over the
leading bits of the hash names the bucket of every key; it doubles, and splits buckets, until
each holds no more text than one task should take. Owner tasks then process their key ranges:
texts with equal hashes form a chain, and their bytes decide whether they are the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import byte_values, numbered, stored

ENTRY = "bucket int, key long, digest binary, keep_id long, keep_row long, group_size long"


def hash_key(digest: bytes, bits: int) -> int:
    """The leading ``bits`` bits of a digest, in the high end of 63 bits."""
    return int.from_bytes(digest[:8], "big") >> (64 - bits) << (63 - bits)


class Directory:
    """Extendible-hash directory: ``slots[prefix]`` is the bucket of all keys with that prefix."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        """``sizes`` holds the bytes under each of 2^k prefixes; buckets split at most to that depth."""
        finest = len(sizes).bit_length() - 1
        total = np.concatenate([[0], np.cumsum(sizes)])
        self.depth, self.slots = 0, [0]
        depths, ranges, full = [0], [(0, len(sizes))], [0]
        while full:
            bucket = full.pop()
            low, high = ranges[bucket]
            if total[high] - total[low] <= capacity or depths[bucket] == finest:
                continue
            if depths[bucket] == self.depth:
                self.slots = [slot for slot in self.slots for _ in range(2)]
                self.depth += 1
            middle, new = (low + high) // 2, len(ranges)
            depths[bucket] += 1
            depths.append(depths[bucket])
            ranges[bucket] = (low, middle)
            ranges.append((middle, high))
            shift = finest - self.depth
            self.slots[middle >> shift:high >> shift] = [new] * ((high - middle) >> shift)
            full += [bucket, new]
        self.buckets = len(ranges)

    def bucket(self, key: int) -> int:
        return self.slots[key >> (63 - self.depth)]


def better(one: tuple, other: tuple) -> tuple:
    """Of two (doc_id, row_id), the one with the larger id; null ids are smallest."""
    return max(one, other, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))


def copies(docs: DataFrame, bucket_bytes: int = 16 << 20, key_bits: int = 63) -> DataFrame:
    """The copy group of every row of ``docs`` (``row_id`` unique, ``doc_id``, ``text``; stored).

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Returns
    ``row_id``, ``doc_id``, ``keep_id`` (largest doc_id of the group), ``group_size``, ``kept`` and
    ``text_sha256``. One row of each group is kept, also among rows that repeat the largest
    doc_id; null ids lose to all others. ``key_bits`` is the length of the hash.
    """

    @F.arrow_udf("binary")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([hashlib.sha256(text.lower()).digest() for text in byte_values(batch)], pa.binary())

    # Row-wise facts stay narrow; texts travel once, to the owner of their bucket.
    members = stored(docs.select("row_id", "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"),
                                 digests("text").alias("digest")), "digests")
    total = members.agg(F.sum("size")).first()[0] or 0
    finest = min(20, max(1, total // bucket_bytes).bit_length() + 3)
    prefix = F.expr(f"cast(conv(hex(substring(digest, 1, 3)), 16, 10) as int) >> {24 - finest}")
    cells = np.zeros(1 << finest, dtype=np.int64)
    for cell, size in (members.groupBy("digest").agg(F.max("size").alias("size"))
                       .groupBy(prefix.alias("cell")).agg(F.sum("size")).collect()):
        cells[cell] = size
    directory = Directory(cells, bucket_bytes)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal texts of a batch become one row, so that a hot text sends few."""
        for batch in batches:
            found: dict[bytes, list] = {}
            rows = zip(batch["doc_id"].to_pylist(), batch["row_id"].to_pylist(), strict=True)
            for text, row in zip(byte_values(batch["text"]), rows, strict=True):
                group = found.setdefault(text.lower(), [row, 0])
                group[0] = better(group[0], row)
                group[1] += 1
            digest = [hashlib.sha256(text).digest() for text in found]
            key = [hash_key(d, key_bits) for d in digest]
            yield pa.record_batch({
                "bucket": pa.array([directory.bucket(k) for k in key], pa.int32()), "key": pa.array(key, pa.int64()),
                "digest": pa.array(digest, pa.binary()),
                "keep_id": pa.array([g[0][0] for g in found.values()], pa.int64()),
                "keep_row": pa.array([g[0][1] for g in found.values()], pa.int64()),
                "group_size": pa.array([g[1] for g in found.values()], pa.int64()), "text": pa.array(found, pa.binary())})

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Walk a key range in order; ``chain`` holds the distinct texts of the current key."""
        at, chain, done = None, {}, []
        for batch in batches:
            for *place, digest, keep_id, keep_row, size, text in zip(*(column.to_pylist() for column in batch.columns),
                                                                     strict=True):
                if place != at:
                    done += ((*at, *link) for link in chain.values())
                    at, chain = place, {}
                link = chain.get(text)
                if link is None:
                    chain[text] = (digest, keep_id, keep_row, size)
                else:
                    chain[text] = (digest, *better(link[1:3], (keep_id, keep_row)), link[3] + size)
            yield entries(done)
            done = []
        yield entries([(*at, *link) for link in chain.values()])

    def entries(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [("bucket", pa.int32()), ("key", pa.int64()), ("digest", pa.binary()), ("keep_id", pa.int64()),
                 ("keep_row", pa.int64()), ("group_size", pa.int64())]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.record_batch([pa.array(column, kind) for column, (_, kind) in zip(columns, kinds, strict=True)],
                               names=[name for name, _ in kinds])

    index = stored(docs.select("row_id", "doc_id", "text").mapInArrow(combine, f"{ENTRY}, text binary")
                   .repartitionById(min(directory.buckets, 20_000), "bucket").sortWithinPartitions("bucket", "key")
                   .mapInArrow(own, ENTRY), "hash-index")
    return (members.join(index, "digest")
            .select("row_id", "doc_id", "keep_id", "group_size", (F.col("row_id") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with ``doc_id`` and ``text``) that stay, one of each group of equal texts."""
    rows = numbered(docs)
    groups = copies(rows.select("row_id", "row.doc_id", "row.text"))
    return rows.join(groups.where("kept").select("row_id"), "row_id", "left_semi").select("row.*")
