"""Operators that compare or move whole tables, against brute force and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm import common, exact_dedup, shards, simhash, warc
from ledgerflow.llm.components import components


def numbered_docs(spark, rows):
    return common.stored(spark.createDataFrame(rows, "doc_id long, text string")
                         .withColumn("row_id", F.monotonically_increasing_id()), "test")


@pytest.mark.parametrize("key_bits, bucket_bytes", [(63, 16 << 20), (2, 16 << 20), (63, 200), (1, 50)])
def test_copies_by_any_hash_length_and_bucket_size(spark, key_bits, bucket_bytes):
    """Short hashes collide all the time; the bytes still decide."""
    draw = random.Random(1)
    texts = ["", None, "a", "A", "É", "é", "long " * 500] + [f"text {i}" for i in range(20)]
    rows = [(i if i % 9 else None, draw.choice(texts)) for i in range(200)] + [(500, "a"), (500, "a")]
    result = exact_dedup.copies(numbered_docs(spark, rows), bucket_bytes, key_bits).collect()
    assert len(result) == len(rows)

    def norm(text):
        return (text or "").encode().lower()

    groups = Counter(hashlib.sha256(norm(text)).hexdigest() for _, text in rows)
    largest = {}
    for doc_id, text in rows:
        digest = hashlib.sha256(norm(text)).hexdigest()
        largest[digest] = max(largest.get(digest, -1), -1 if doc_id is None else doc_id)
    assert Counter(row["text_sha256"] for row in result) == groups
    assert all(row["group_size"] == groups[row["text_sha256"]] for row in result)
    assert all(row["keep_id"] == largest[row["text_sha256"]] for row in result)
    assert Counter(row["text_sha256"] for row in result if row["kept"]) == Counter(dict.fromkeys(groups, 1))


def test_directory_splits_only_full_buckets():
    directory = exact_dedup.Directory(np.array([10, 10, 0, 90, 5, 5, 5, 5]), 30)
    buckets = [directory.bucket(prefix << 60) for prefix in range(8)]
    assert directory.depth == 3
    assert buckets[0] == buckets[1] != buckets[2] != buckets[3]
    assert len(set(buckets[4:])) == 1


def test_without_copies_keeps_columns_and_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "x", 5), (1, "x", 5), (None, "X", 6), (2, "y", 7)], "doc_id long, text string, row_id int")
    assert sorted(map(tuple, exact_dedup.without_copies(docs).collect())) == [(1, "x", 5), (2, "y", 7)]
    assert exact_dedup.without_copies(docs.limit(0)).count() == 0


def fingerprint_by_hand(text, shingle):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_groups_equal_brute_force(spark):
    draw = random.Random(2)
    base = [[f"w{draw.randint(0, 99)}" for _ in range(60)] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (None, "one")]
    for i in range(4, 120):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(60)] = "changed"
        rows.append((i, " ".join(words)))
    prints = [fingerprint_by_hand(text, 4) for _, text in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    first = {g: min(doc for (doc, _), h in zip(rows, group, strict=True) if h == g and doc is not None) for g in set(group)}
    result = simhash.near_groups(numbered_docs(spark, rows), 4, 4).collect()
    expected = Counter((doc, p, first[g]) for (doc, _), p, g in zip(rows, prints, group, strict=True))
    assert Counter((r["doc_id"], r["fingerprint"] % 2 ** 64, r["component_id"]) for r in result) == expected
    assert sum(r["kept"] for r in result) == len(set(group))
    assert simhash.without_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trie_join_finds_every_pair():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2 ** 63, 3, dtype=np.uint64)
    keys = np.unique(np.concatenate([centre[rng.integers(0, 3, 400)] ^ sum(np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)
                                                                          for _ in range(2))]))
    expected = {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys))
                if int(keys[i] ^ keys[j]).bit_count() <= 3 and keys[i] >> np.uint64(60) == keys[j] >> np.uint64(60)}
    found = [pair for part in simhash.trie_links(keys, 4, 3, portion=50) for pair in zip(*(side.tolist() for side in part), strict=True)]
    assert set(found) == expected
    assert len(found) == len(expected)
    group = np.arange(len(keys))
    for _ in keys:
        for i, j in expected:
            group[i] = group[j] = min(group[i], group[j])
    for held_links in (1, 100, 1_000_000):
        assert simhash.linked_groups(keys, 4, 3, held_links).tolist() == group.tolist()


def test_crowded_band_values_are_spread_and_keep_their_links(spark):
    """Fingerprints with equal leading bits, each with a neighbour four bits away."""
    rng = np.random.default_rng(9)
    centre = rng.integers(0, 2 ** 50, 1_000, dtype=np.uint64)
    far = np.array([sum(1 << int(bit) for bit in rng.choice(50, 4, replace=False)) for _ in centre], dtype=np.uint64)
    keys = np.unique(np.concatenate([centre, centre ^ far])).view(np.int64)
    prints = common.stored(spark.createDataFrame([(key,) for key in keys.tolist()], "fingerprint long"), "test")
    sizes = [row["count"] for row in simhash.dealt(prints, 4, 100).groupBy("band", "value").count().collect()]
    assert max(sizes) <= 100
    found = {row["node"]: row["component"] for row in components(simhash.near_links(prints, 4, group_rows=100)).collect()}
    assert all(found[a] == found[b] for a, b in zip(centre.tolist(), (centre ^ far).tolist(), strict=True))
    assert len(set(found.values())) == len(centre)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 40)] + [(7, 7)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(61)}) == 1
    assert len({found[1000 + i] for i in range(40)}) == 1
    assert len(set(found.values())) == 2


@pytest.mark.parametrize("bucket_bytes", [100, 1 << 20])
def test_shards_hold_every_record_once_in_gapless_slots(spark, bucket_bytes):
    rows = [(i if i % 7 else None, "é" * (i % 50) if i % 5 else None, i) for i in range(300)] + [(1, "same", 0)] * 100
    records = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    result = shards.write_shards(records, "doc_id", size, 4, bucket_bytes=bucket_bytes).withColumn(
        "grown", shards.shard_of(F.col("row.doc_id"), 5)).collect()
    assert Counter(tuple(r["row"]) for r in result) == Counter(rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in result if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown"] in (r["shard"], 4) for r in result)
    order = [r["row"]["shard"] for r in sorted(result, key=lambda r: (r["shard"], r["slot"])) if r["shard"] == 0]
    assert order != sorted(order)
    assert shards.write_shards(records.limit(0), "doc_id", size, 4).count() == 0


# Payloads made up for the test; some imitate record openings, true and false.
FALSE_RECORD = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\nabc\r\n\r\n"
PAYLOADS = ["", None, "plain", "plain", "WARC/1.0", "WARC/1.0\r\n\r\n", FALSE_RECORD % 3, FALSE_RECORD % 3 * 5 + "tail",
            FALSE_RECORD % 99999, "é漢" * 300 + "\r\n\r\nWARC/1.", "x" * 9000]


@pytest.mark.parametrize("compression, split", [("gzip", "128m"), ("none", "3000")])
def test_archives_read_back_whatever_payloads_hold(spark, compression, split):
    rows = [(i, None if i % 10 == 3 else f"http://a.com/{i}\n", PAYLOADS[i % len(PAYLOADS)] if i % 3 else f"own {i}") for i in range(150)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        path = warc.write_archives(pages, compression=compression)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "100")
        result = {int(row["page"]): row for row in warc.read_archives(spark, path, block_bytes=2_000).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(result) == list(range(150))
    first = {}
    for page, _, html in rows:
        payload = (html or "").encode()
        row = result[page]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        known = first.setdefault(payload, page)
        assert (row["kind"], row["refers"]) == (("response", None) if known == page else ("revisit", str(known)))


@pytest.mark.parametrize("compression, split", [("gzip", "128m"), ("none", "150")])
def test_archives_read_back_urls_that_hold_the_magic(spark, compression, split):
    urls = ["http://x.org/WARC/1.0/spec", "WARC/1.", "http://a.com/\nWARC/1.0\r\nWARC/1.1", "http://a.com/"] * 10
    pages = spark.createDataFrame([(i, url, f"page {i}") for i, url in enumerate(urls)], "page_id long, url string, html string")
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        path = warc.write_archives(pages.coalesce(1), compression=compression)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "10")
        result = {int(row["page"]): row["url"] for row in warc.read_archives(spark, path, block_bytes=2_000).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert result == {i: re.sub(r"[\r\n]+", " ", url) for i, url in enumerate(urls)}


def test_archives_of_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(pages)).count() == 0
