"""Splitting texts into the pieces that tokenizer libraries encode separately.

The libraries carry the character tables of one Unicode version and the ``regex`` module those of
another, so some thousand rare characters are letters or digits to one and not to the other. Texts
without such characters are split by the plain pattern, the others by one that lists the characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import regex
import tiktoken

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CLASSES = (r"\p{L}", r"\p{N}")


def ranges(characters: Iterable[str]) -> str:
    """The characters as ranges inside a character class."""
    points = np.array(sorted(map(ord, characters)), dtype=np.int64)
    firsts = points[np.diff(points, prepend=-2) != 1]
    lasts = points[np.diff(points, append=1 << 30) != 1]
    return "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in zip(firsts, lasts, strict=True))


class Split(NamedTuple):
    """A pattern as the ``regex`` module reads it, the same with listed characters, and the code points on which they differ."""

    plain: str
    listed: str
    differing: np.ndarray

    def pieces(self) -> Callable[[str], list[str]]:
        """A function from a text to its pieces."""
        plain, listed = regex.compile(self.plain).findall, regex.compile(self.listed).findall
        differs = np.zeros(0x110000, dtype=bool)
        differs[self.differing] = True

        def pieces(text: str) -> list[str]:
            if not text.isascii() and differs[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)].any():
                return listed(text)
            return plain(text)

        return pieces


@lru_cache
def library_split(pattern: str = SPLIT_PATTERN) -> Split:
    """``pattern`` with letters and digits as the tokenizer libraries know them, found by asking for every character."""
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    listed, differing = pattern, set()
    for name in CLASSES:
        # An encoding whose pattern is the class alone passes over all other characters.
        encoding = tiktoken.Encoding("class", pat_str=name, mergeable_ranks=single_bytes, special_tokens={})
        members = set(bytes(encoding.encode_ordinary(characters)).decode())
        differing |= members ^ set(regex.findall(name, characters))
        listed = listed.replace(name, f"[{ranges(members)}]")
    # Version 1 of the module's syntax allows a class inside a class.
    return Split(pattern, f"(?V1){listed}", np.array(sorted(map(ord, differing)), dtype=np.int32))
