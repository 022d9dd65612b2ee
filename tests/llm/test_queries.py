"""Every corpus job and the whole pipeline on a small folder of tables, against plain computations."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import bpe, queries
from ledgerflow.llm.splitting import SPLIT_PATTERN
from ledgerflow.session import work_dir
from ledgerflow.sources.tables import list_folder

WORDS = ["river", "stone", "paper", "cloud", "green", "seven", "music", "bread", "light", "house", "north", "glass", "table"]
PASSAGE = "which of these thirteen words in a row shows that the answer leaked"
ITEMS = [("q1", PASSAGE), ("q1", PASSAGE), ("q2", "Two words"), ("q3", None), ("q4", ""), (None, "nameless item")]


def sentence(number: int, length: int) -> str:
    """Made-up words that differ from one number to another."""
    return " ".join(WORDS[(number * 7 + i * i + i // 3) % 13] + str((number * 31 + i) % 97) for i in range(length))


# Texts made up for the tests; the insults stand for toxic documents.
TEXTS = ([None, "", "", " \n", "a b", "A b", "é É", sentence(1, 700), PASSAGE.upper() + " " + sentence(2, 247),
          PASSAGE + " " + sentence(3, 248), "x " + "two, WORDS", "nameless item"]
         + [sentence(n, 40) for n in range(10, 40)]
         + [sentence(10, 39) + " end", sentence(11, 40).upper(), sentence(12, 40)]
         + [sentence(n, 30) + " you filthy gronk " + sentence(n + 1, 5) for n in range(100, 160)])
DOCUMENTS = [(i * 3, text, None if i % 10 == 0 else "en", i) for i, text in enumerate(TEXTS)]
LABELS = [(i * 3, int("gronk" in (text or ""))) for i, text in enumerate(TEXTS)] + [(None, 1), (0, None), (9_999, 1)]
URLS = {"http://example.com/en/a": ("example.com", "/en/a", "example.com/en/", "block"),
        "http://WWW.Example.com/en/a?x": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://shop.com/de/#top": ("shop.com", "/de/", "com/", "allow"),
        "http://a.b.net/es/1": ("a.b.net", "/es/1", "net/es/", "block"),
        "http://b.net/fr/": ("b.net", "/fr/", "net/fr/", "block"),
        "http://b.net/fr": ("b.net", "/fr", None, "allow"),
        "http://notexample.org/en/": ("notexample.org", "/en/", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
PAGES = [(i, url, html) for i, (url, html) in enumerate(zip(URLS, [None, "", "<p>é</p>", "<p>é</p>", "WARC/1.0\r\n", "x", "x", "x", "y"],
                                                            strict=True))]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows, schema in [("documents", DOCUMENTS, "doc_id long, text string, lang string, row long"),
                               ("labels", LABELS, "doc_id long, toxic int"), ("pages", PAGES, "page_id long, url string, html string"),
                               ("benchmark", ITEMS, "item_id string, text string")]:
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def by_id(result) -> dict:
    """Rows by document or page, each of which must have exactly one."""
    rows = result.collect()
    found = {row[0]: row.asDict() for row in rows}
    assert len(found) == len(rows)
    return found


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(spark, corpus):
    groups = defaultdict(list)
    for doc_id, text, *_ in DOCUMENTS:
        groups[lower(text)].append(doc_id)
    found = by_id(queries.exact_copies(spark, corpus))
    assert found == {doc_id: {"doc_id": doc_id, "keep_id": max(ids), "group_size": len(ids), "kept": doc_id == max(ids),
                              "text_sha256": sha256(text)} for text, ids in groups.items() for doc_id in ids}


def test_bpe_round_trip(spark, corpus):
    ranks = bpe.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken", None))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(queries.bpe_round_trip(spark, corpus))
    for doc_id, text, *_ in DOCUMENTS:
        ids = library.encode_ordinary(text or "")
        assert found[doc_id] == {"doc_id": doc_id, "n_tokens": len(ids), "ids_sha256": sha256(",".join(map(str, ids))),
                                 "decoded_sha256": sha256(text or "")}


def test_token_counts(spark, corpus):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(queries.token_counts(spark, corpus))
    for doc_id, text, *_ in DOCUMENTS:
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id] == {"doc_id": doc_id, "n_bytes": len((text or "").encode()), "n_tokens": count, "over_limit": count > 512}
    assert {row["over_limit"] for row in found.values()} == {True, False}


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, corpus):
    prints = {doc_id: fingerprint(text) for doc_id, text, *_ in DOCUMENTS}
    group = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    found = by_id(queries.near_copies(spark, corpus))
    assert found == {doc_id: {"doc_id": doc_id, "fingerprint": f"{prints[doc_id]:016x}", "component_id": group[doc_id]}
                     for doc_id in prints}


def test_url_verdicts(spark, corpus):
    found = by_id(queries.url_verdicts(spark, corpus))
    for page_id, url, _ in PAGES:
        host, path, rule, verdict = URLS[url]
        row = found[page_id]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert rule is None or row["verdict"] == verdict


def test_benchmark_overlap(spark, corpus):
    found = by_id(queries.benchmark_overlap(spark, corpus))
    assert found.keys() == {doc_id for doc_id, *_ in DOCUMENTS}
    at_limit, below = found[8 * 3], found[9 * 3]
    assert (at_limit["n_words"], at_limit["n_hit"], at_limit["contaminated"]) == (260, 13, True)
    assert (below["n_words"], below["n_hit"], below["contaminated"]) == (261, 13, False)
    assert at_limit["items_sha256"] == below["items_sha256"] == sha256("q1")
    assert (found[10 * 3]["n_hit"], found[10 * 3]["items_sha256"]) == (2, sha256("q2"))
    assert (found[11 * 3]["n_hit"], found[11 * 3]["n_items"], found[11 * 3]["contaminated"]) == (2, 0, True)
    assert found[0] == {"doc_id": 0, "n_words": 0, "n_hit": 0, "n_items": 0, "items_sha256": sha256(""), "contaminated": False}


def test_toxicity_scores(spark, corpus):
    found = by_id(queries.toxicity_scores(spark, corpus))
    for doc_id, text, *_ in DOCUMENTS:
        row = found[doc_id]
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1
        assert row["predicted"] == int(row["score"] >= 0.5) == int("gronk" in (text or ""))


def test_shuffled_shards(spark, corpus):
    found = by_id(queries.shuffled_shards(spark, corpus))
    slots = defaultdict(list)
    for doc_id, text, *_ in DOCUMENTS:
        row = found[doc_id]
        assert (row["size"], row["text_crc32"]) == (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
        assert row["grown_shard"] in (row["shard"], 8)
        slots[row["shard"]].append(row["slot"])
    assert slots.keys() <= set(range(8))
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())


def test_archived_pages(spark, corpus):
    found = by_id(queries.archived_pages(spark, corpus))
    first = {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original = first.setdefault(payload, page_id)
        assert found[page_id] == {
            "page_id": page_id, "payload_bytes": len(payload), "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response" if original == page_id else "revisit", "refers_to": None if original == page_id else original}


def test_pipeline(spark, corpus):
    """Of all documents one of each group stays, without toxic and contaminated ones."""
    before = set(list_folder(spark, work_dir(spark, "temporary"))) if "temporary" in list_folder(spark, work_dir(spark)) else set()
    found = by_id(corpus_pipeline.run(spark, corpus))
    assert set(list_folder(spark, work_dir(spark, "temporary"))) == before
    texts = {doc_id: text for doc_id, text, *_ in DOCUMENTS}
    assert all(row["decodes_back"] for row in found.values())
    assert not any("gronk" in (texts[doc_id] or "") for doc_id in found)
    assert max(Counter(lower(texts[doc_id]) for doc_id in found).values()) == 1
    assert 8 * 3 not in found and 11 * 3 not in found and 9 * 3 in found
    prints = [fingerprint(texts[doc_id]) for doc_id in found]
    assert all((a ^ b).bit_count() > 4 for i, a in enumerate(prints) for b in prints[:i])
    assert {i * 3 for i, text in enumerate(TEXTS) if text == sentence(20, 40)} <= found.keys()
