"""Operators that judge each text by itself, against the public libraries and brute force."""

from __future__ import annotations

import os
import random
import re
import textwrap
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import bpe, contamination, licenses, token_counts, toxicity, url_rules
from ledgerflow.llm.splitting import SPLIT_PATTERN

# Texts made up for the tests: nothing, white space, mixed scripts, special strings, long runs.
ODD_TEXTS = [None, "", " ", "\n\n \t", "it's 42  times", "漢字と😀 é́", "a<|endoftext|>b<|endoftext|>", "x" * 50_000,
             " " * 3_000 + "end", "the the the", "the the the", "\u0085   ÀÉ",
             # Letters and digits of recent Unicode versions, which tokenizer libraries may not know yet.
             "a\U00010ee7b \u1c8ac 1\U00011de32 \u088f\u0301x", " \ua7cex é\U0001246f\U00012475 9"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(count: int) -> list[str]:
    draw = random.Random(5)
    parts = ["the", " a", "ing", "  ", "\n", "é", "漢", "😀", "'s", "12", "--", "<|endoftext|>", "\u0085", "Zz"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(1, 40))) for _ in range(count)]


def texts_frame(spark, texts):
    return spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")


def test_bpe_encodes_as_the_library_and_decodes_back(spark):
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD_TEXTS + random_texts(500)
    encode, decode = bpe.encoder(spark, ranks), bpe.decoder(spark, ranks)
    rows = (texts_frame(spark, texts).select("doc_id", encode("text").alias("ids"))
            .select("doc_id", "ids", decode("ids").alias("back")).collect())
    both = texts_frame(spark, texts).select("doc_id", bpe.codec(spark, ranks)("text").alias("both")).select("doc_id", "both.*").collect()
    assert sorted(map(tuple, both)) == sorted(map(tuple, rows))
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert row["back"] == text


def test_bpe_gives_the_same_tokens_when_few_states_fit():
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    small, large = bpe.MergeTransducer(ranks, state_limit=3), bpe.MergeTransducer(ranks)
    for text in random_texts(200):
        assert small.encode(text.encode()) == large.encode(text.encode())


def test_bpe_keeps_the_common_states_when_too_many_are_held():
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    large = bpe.MergeTransducer(ranks)
    texts = [text.encode() for text in random_texts(200)]
    ids = list(map(large.encode, texts))
    small = bpe.MergeTransducer(ranks, state_limit=len(large.states) - 1)
    assert list(map(small.encode, texts)) == ids
    small.encode(b"x" * 10_000 + texts[0])
    held = len(small.states)
    small.thin_out()
    assert 1 < len(small.states) < held
    assert list(map(small.encode, texts)) == ids


def test_decoding_waits_for_split_characters():
    tokens = {0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"x"}
    assert list(bpe.decode_stream(tokens, [2, 0, 1, 0], step=2)) == ["x", "é", "�"]


def test_token_counts_equal_the_library(spark):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    texts = ODD_TEXTS + random_texts(500)
    count = token_counts.token_counter(spark, content)
    expected = [len(e.ids) for e in Tokenizer.from_str(content).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = texts_frame(spark, texts).select("doc_id", count("text").alias("n")).collect()
    assert [n for _, n in sorted((row["doc_id"], row["n"]) for row in rows)] == expected


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://WWW.Example.com/en/1?q=/x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://a.net/es/", "a.net", "/es/", "net/es/", "block"),
    ("http://a.net/esp", "a.net", "/esp", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                   ("net", "/es/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, url, "clash")], "page_id long, url string, rule string")
    row = url_rules.judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict").first()
    assert tuple(row) == (1, host, path, rule, verdict)


def test_url_rules_may_be_empty(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")] * 3, "page_id long, url string")
    assert [row["verdict"] for row in url_rules.judge_urls(pages, rules).collect()] == ["allow"] * 3


def overlap_by_hand(text, items, width):
    """Every window compared with every place of the text."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, passage in items:
        other = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), passage or ""))
        for start in range(max(1, len(other) - width + 1) if other else 0):
            window = other[start:start + width]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [4 << 20, 200])
def test_contamination_equals_brute_force(spark, block_bytes):
    draw = random.Random(8)
    items = [(i, " ".join(draw.choice("abcd") for _ in range(n))) for i, n in enumerate([0, 1, 3, 6, 9, 9])] + [(6, None), (7, "É Q-r")]
    texts = [None, "", "zz", "é q r", "a"] + [" ".join(draw.choice("ABcdxy") for _ in range(draw.randint(1, 80))) for _ in range(80)]
    texts += texts[-2:]
    found = contamination.contamination(texts_frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"),
                                        4, block_bytes).select("row.doc_id", "found.*").collect()
    assert sorted(row["doc_id"] for row in found) == list(range(len(texts)))
    for row in found:
        assert (row["n_words"], row["n_hit"], row["items"]) == overlap_by_hand(texts[row["doc_id"]], items, 4)
        assert sum(span["end"] - span["first"] for span in row["spans"]) == row["n_hit"]
        assert all(a["end"] < b["first"] for a, b in zip(row["spans"], row["spans"][1:], strict=False))


def test_contamination_without_benchmark(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    found = contamination.contamination(texts_frame(spark, ["a b"]), nothing)
    assert found.select("found.n_words", "found.n_hit").first() == (2, 0)


def test_licenses_in_other_spelling_and_layout(spark):
    mit = "Copyright (c) 2020 Some Owner\n\n" + licenses.GRANT_MIT.lower().replace(" ", "\n", 40) + "\n\n" + licenses.WARRANTY_MIT
    texts = [None, "", "...", "Some words.\nLICENCED under the Apache Licence version 2.0!\nMore.", mit, mit + " and more",
             "Licensed under the Apache License, Version 2.0 or later"]
    rows = licenses.scan_licenses(texts_frame(spark, texts)).select("row.doc_id", "text_license", "licenses").collect()
    assert sorted(map(tuple, rows), key=lambda row: row[0]) == [
        (0, None, []), (1, None, []), (2, None, []), (3, None, ["Apache-2.0"]), (4, "MIT", ["MIT"]), (5, None, []), (6, None, [])]


def test_whole_licenses_and_standard_headers(spark):
    """Copies in another layout, with made-up owners."""
    expected = []
    for file in sorted(Path(licenses.__file__).with_name(licenses.TEXTS).iterdir()):
        text = file.read_text(encoding="utf-8")
        for width in (45, 60, 1_000):
            blocks, lines = [[]], text.splitlines()
            for line in lines:
                if not line.strip() or licenses.STATEMENT.match(line):
                    blocks += [[line], []]
                else:
                    blocks[-1].append(line)
            expected.append(("\n".join(textwrap.fill(" ".join(block), width, break_long_words=False, break_on_hyphens=False)
                                       if len(block) > 1 else "".join(block) for block in blocks), file.stem))
    bsd = Path(licenses.__file__).with_name(licenses.TEXTS).joinpath("BSD-3-Clause.txt").read_text(encoding="utf-8")
    expected.append((bsd.replace("the University", "Some Owner").replace("THE REGENTS", "THE COPYRIGHT HOLDERS"), "BSD-3-Clause"))
    expected.append(("Copyright 2020 Some Owner. Licensed under the MIT License.", "MIT"))
    headers = [("# Copyright 2020 Some Owner Inc.\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use"
                " this file except in compliance with the License.\n# More.\ncode()", "Apache-2.0"),
               ("/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public"
                " License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later"
                " version.\n * More. */", "GPL-3.0")]
    rows = licenses.scan_licenses(texts_frame(spark, [text for text, _ in expected + headers])).collect()
    found = {row["row"]["doc_id"]: (row["text_license"], row["licenses"]) for row in rows}
    for i, (_, name) in enumerate(expected):
        assert found[i][0] == name and name in found[i][1]
    assert [found[len(expected) + i] for i in range(2)] == [(None, [name]) for _, name in headers]


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(4)
    odds, moves = rng.normal(size=7), rng.normal(size=(2, 2))
    starts = np.array([True, False, False, False, True, False, False])
    marginal, _ = toxicity.forward_backward(odds, starts, moves)
    for begin, end in ((0, 4), (4, 7)):
        weight = np.zeros(end - begin)
        total = 0.0
        for tags in np.ndindex(*[2] * (end - begin)):
            score = np.exp(sum(odds[begin + i] * t for i, t in enumerate(tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:], strict=False)))
            total += score
            weight += score * np.array(tags)
        np.testing.assert_allclose(marginal[begin:end], weight / total, rtol=1e-9)


def test_toxicity_on_held_out_texts(spark):
    """Made-up words: one in four documents holds an insult out of three."""
    draw = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(800):
        text = [draw.choice(words) for _ in range(draw.randint(5, 60))]
        if toxic := int(i % 4 == 0):
            text.insert(draw.randrange(len(text)), draw.choice(["Blurgh,", "snarfo", "GNARKED"]))
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id % 5 > 0"))
    judge = toxicity.toxicity(spark, field)
    held = docs.where("doc_id % 5 = 0").select("text", "toxic", judge("text").alias("r")).collect()
    assert np.mean([(row["r"]["score"] >= 0.5) == row["toxic"] for row in held]) >= 0.95
    for row in held:
        for span in row["r"]["spans"]:
            assert re.match("(?i)blurgh|snarfo|gnarked", row["text"][span["start"]:span["end"]])
    empty = texts_frame(spark, [None, ""]).select(judge("text")["score"]).collect()
    assert all(0 <= row[0] < 0.5 for row in empty)


def test_toxicity_without_labels(spark):
    docs = texts_frame(spark, ["some words", None])
    field = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [row[0] for row in docs.select(toxicity.toxicity(spark, field)("text")["score"]).collect()]
    assert all(0 <= score < 0.5 for score in scores)
    assert docs.where(F.lit(False)).select(toxicity.toxicity(spark, field)("text")).count() == 0
