"""Token counts under a byte-level BPE tokenizer file, merging only what is not a whole token.

Most pieces of a text are vocabulary strings. Such a piece counts as one token without any
merging if the merges do build that string when it stands alone; this is proved once for the
whole vocabulary. Only the remaining pieces go through the merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.common import CACHED_LENGTH, slices, without_cycle_search
from ledgerflow.llm.splitting import library_split


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(0x100 + i) for i, byte in enumerate(others)}


def special_strings(spec: dict) -> list[str]:
    """The added tokens that the tokenizer cuts out of a text, longest first.

    Raises ValueError for a tokenizer file with features that this module does not cover.
    """
    before, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
    if (spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or not before.get("use_regex", True)
            or before.get("add_prefix_space") or spec.get("normalizer")
            or any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added)):
        raise ValueError("only plain byte-level BPE tokenizer files are covered")
    return sorted((token["content"] for token in added), key=len, reverse=True)


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """The vocabulary strings that the merges build when the string stands alone, as ordinary text."""
    letters = {letter: byte for byte, letter in byte_letters().items()}
    found = set()
    for string in tokenizer.get_vocab(with_added_tokens=False):
        if all(letter in letters for letter in string) and len(tokenizer.model.tokenize(string)) == 1:
            try:
                found.add(bytes(letters[letter] for letter in string).decode())
            except UnicodeDecodeError:  # part of a character: no piece of a text equals it
                continue
    return found


class MergedCounts(dict):
    """Token counts of the pieces that had to be merged; forgets all when ``limit`` are held."""

    def __init__(self, tokenizer: Tokenizer, whole: set[str], limit: int = 400_000):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole = whole
        self.merge = tokenizer.model.tokenize
        self.letters = byte_letters()
        self.limit = limit + len(whole)

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        count = len(self.merge(piece.encode().decode("latin-1").translate(self.letters)))
        if len(piece) <= CACHED_LENGTH:
            self[piece] = count
        return count


def token_counter(spark: SparkSession, tokenizer_json: str):
    """A column function from text to its number of tokens (``long``).

    ``tokenizer_json`` is the content of a tokenizer file. Special strings inside a text count
    as one token each; nothing is added at its ends. A null or empty text has no tokens.
    """
    specials, how = special_strings(json.loads(tokenizer_json)), library_split()
    shared = spark.sparkContext.broadcast((tokenizer_json, whole_tokens(Tokenizer.from_str(tokenizer_json))))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_of_file, whole = shared.value
        counts = MergedCounts(Tokenizer.from_str(text_of_file), whole)
        split = how.pieces()
        special = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")

        def tokens(text: str) -> int:
            parts = special.split(text)
            return len(parts) - 1 + sum(sum(map(counts.__getitem__, split(part))) for part in parts)

        for batch in slices(without_cycle_search(batches)):
            yield pa.array(np.array([tokens(text) if text else 0 for text in batch.to_pylist()], dtype=np.int64))

    return count
