"""Byte-level BPE encoding with a lazily determinised transducer, and streaming decoding.

The merge list of a byte-level BPE vocabulary defines one token sequence for every byte
string. Two facts turn that definition into a left-to-right machine:

* every prefix of a string has its own encoding, and the encoding of a longer prefix that
  ends in token ``t`` is the encoding of the part before ``t`` followed by ``t``;
* ``t`` may follow token ``p`` exactly when no merge would ever join bytes across the seam
  between them, which depends on ``p`` and ``t`` alone.

A state is the set of open paths: for every boundary that a vocabulary string could still
start from, the last token before it, the tokens not yet emitted, and the position in the
vocabulary trie. Tokens that all open paths share are emitted at once, so the lookahead is
bounded by the longest vocabulary string. States are built when a text first reaches them.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import CACHED_LENGTH, slices, without_cycle_search
from ledgerflow.llm.splitting import SPLIT_PATTERN, Split, library_split

NEVER = 1 << 60
# Bytes of a piece between two looks at the number of states held.
CHECKED_BYTES = 4_096
# Most states that a worker holds, about a kilobyte each.
STATE_LIMIT = 320_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file (one base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class State(dict):
    """A determinised state: next state and emitted tokens by byte, filled on demand.

    ``paths`` holds three values for each open path, one path after the other: the last token
    before its boundary, the tokens not yet emitted, and its node in the vocabulary trie.
    """

    __slots__ = ("paths",)

    def __init__(self, paths: tuple):
        super().__init__()
        self.paths = paths


class MergeTransducer:
    """Encode byte strings by the merges of ``ranks``; holds at most ``state_limit`` states."""

    def __init__(self, ranks: dict[bytes, int], state_limit: int = STATE_LIMIT):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.state_limit = state_limit
        self.children: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        self.inner: set[int] = set()
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner.add(node)
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
            self.token_at[node] = rank
        self.edges: dict[tuple[int, int], list[int] | None] = {}
        self.seams: dict[int, bool] = {}
        self.states: dict[tuple, State] = {}
        self.clear()

    def clear(self) -> None:
        """Forget all states; emptying them first breaks their references to each other."""
        for state in self.states.values():
            state.clear()
        self.states.clear()
        self.start = self.state((-1, (), 0))

    def thin_out(self) -> None:
        """Forget the states that at most one byte has followed, which few texts pass through; all if most would stay."""
        common = {paths: state for paths, state in self.states.items() if len(state) > 1}
        if len(common) > self.state_limit // 2:
            self.clear()
            return
        for state in self.states.values():
            if len(state) < 2:
                state.clear()
        for state in common.values():
            for byte in [byte for byte, (following, _) in state.items() if not following]:
                del state[byte]
        self.states = common
        self.start = self.state((-1, (), 0))

    def state(self, paths: tuple) -> State:
        found = self.states.get(paths)
        if found is None:
            found = self.states[paths] = State(paths)
        return found

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        ids: list[int] = []
        state = self.start
        for at in range(0, len(piece), CHECKED_BYTES):
            if len(self.states) > self.state_limit:
                self.thin_out()
                state = self.state(state.paths)
            for byte in piece[at:at + CHECKED_BYTES]:
                state, emitted = state.get(byte) or self.advance(state, byte)
                if emitted:
                    ids += emitted
        return ids + list(state.paths[-2])

    def advance(self, state: State, byte: int) -> tuple[State, tuple]:
        """Build the transition of ``state`` on ``byte``."""
        children, inner, tokens, seams = self.children, self.inner, self.token_at, self.seams
        open_paths: list = []
        ended = None
        values = iter(state.paths)
        for last, pending, node in zip(values, values, values, strict=True):
            child = children.get(node << 8 | byte)
            if child is None:
                continue
            if ended is None and child in tokens:
                token = tokens[child]
                follows = seams.get(last << 20 | token)
                if self.may_follow(last, token) if follows is None else follows:
                    ended = token, (*pending, token), 0
            if child in inner:
                open_paths += last, pending, child
        open_paths += ended
        settled = ()
        if open_paths[1]:
            waiting = open_paths[1::3]
            settled = os.path.commonprefix(waiting)
            open_paths[1::3] = [pending[len(settled):] for pending in waiting]
        state[byte] = step = (self.state(tuple(open_paths)), settled)
        return step

    def may_follow(self, before: int, token: int) -> bool:
        """Whether no merge joins bytes across the seam between two neighbouring tokens."""
        if len(self.seams) > 400_000:
            self.seams.clear()
        found = self.edge(token, 0) is not None if before < 0 else self.seam_holds(before, token)
        self.seams[before << 20 | token] = found
        return found

    def seam_holds(self, before: int, token: int) -> bool:
        left, right = self.edge(before, -1), self.edge(token, 0)
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            # The tokens at the seam last until they are merged into the next larger ones.
            left_ends = left[i + 1] if i + 1 < len(left) else NEVER
            right_ends = right[j + 1] if j + 1 < len(right) else NEVER
            joined = self.ranks.get(self.tokens[left[i]] + self.tokens[right[j]], NEVER)
            if joined < left_ends and joined <= right_ends and joined < NEVER:
                return False
            if left_ends == right_ends == NEVER:
                return True
            if left_ends <= right_ends:
                i += 1
            else:
                j += 1

    def edge(self, token: int, side: int) -> list[int] | None:
        """The tokens that merging makes at one side (0 first, -1 last) of ``token``, smallest first.

        None when merging never makes ``token`` at all.
        """
        if (token, side) not in self.edges:
            parts = [self.tokens[token][i:i + 1] for i in range(len(self.tokens[token]))]
            made = [self.ranks[parts[side]]]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
                if rank == NEVER:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if self.ranks[parts[side]] != made[-1]:
                    made.append(self.ranks[parts[side]])
            self.edges[token, side] = made if len(parts) == 1 else None
        return self.edges[token, side]


class EncodedPieces(dict):
    """Token ids (as int32 bytes) by piece of text.

    At ``limit`` pieces the held ones become the older generation and the one before is dropped,
    so frequent pieces stay.
    """

    def __init__(self, transducer: MergeTransducer, limit: int = 150_000):
        super().__init__()
        self.transducer = transducer
        self.limit = limit
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            ids = array("i", self.transducer.encode(piece.encode())).tobytes()
        if len(piece) <= CACHED_LENGTH:
            self[piece] = ids
        return ids


def encode_texts(batches: Iterator[pa.Array], kept: dict, how: Split, state_limit: int = STATE_LIMIT) -> Iterator[pa.Array]:
    """Token ids of text batches. ``kept`` holds the ``ranks``, and from the first call on the states built so far."""
    if "pieces" not in kept:
        gc.collect()  # states of an earlier job refer to each other and would stay
        kept["pieces"] = EncodedPieces(MergeTransducer(kept["ranks"], state_limit))
    pieces, split = kept["pieces"], how.pieces()
    for batch in slices(without_cycle_search(batches), 100):
        ids = [b"".join(map(pieces.__getitem__, split(text))) if text else b"" for text in batch.to_pylist()]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def encoder(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A column function from text to its token ids (``array<int>``).

    Every match of ``pattern`` is encoded separately, without special tokens. A null or
    empty text has no tokens. The vocabulary (about a megabyte) is broadcast; a worker keeps
    its copy between tasks, and with it the transducer's states.
    """
    shared, how = spark.sparkContext.broadcast({"ranks": ranks}), library_split(pattern)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_texts(batches, shared.value, how)

    return encode


def decode_stream(tokens: dict[int, bytes] | list[bytes], ids: list[int], step: int = 65_536) -> Iterator[str]:
    """The text of ``ids`` in parts; a character that is split between parts waits for its last byte.

    Bytes that are not UTF-8 become replacement characters, unknown ids raise a LookupError.
    """
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), step):
        yield state.decode(b"".join(map(tokens.__getitem__, ids[at:at + step])))
    yield state.decode(b"", final=True)


def decode_ids(batch: pa.Array, tokens: dict[int, bytes] | list[bytes]) -> pa.Array:
    """The texts of a batch of token id lists, null for null."""
    ends, ids = batch.offsets.to_pylist(), batch.values.to_numpy()
    return pa.array([None if missing else "".join(decode_stream(tokens, ids[a:b].tolist()))
                     for a, b, missing in zip(ends, ends[1:], batch.is_null().to_pylist(), strict=False)], pa.string())


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function from token ids to their text; null for null."""
    shared = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield decode_ids(batch, shared.value)

    return decode


def codec(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, state_limit: int = STATE_LIMIT):
    """A column function from text to ``struct<ids, decoded>``: its token ids and the text they decode to.

    As ``encoder`` and ``decoder`` one after the other, without sending the ids between workers.
    A smaller ``state_limit`` saves memory and takes more time.
    """
    shared, how = spark.sparkContext.broadcast({"ranks": ranks}), library_split(pattern)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kept = shared.value
        by_id = [b""] * (max(kept["ranks"].values()) + 1)
        for token, rank in kept["ranks"].items():
            by_id[rank] = token
        for ids in encode_texts(batches, kept, how, state_limit):
            texts = decode_ids(ids, by_id)
            yield pa.StructArray.from_arrays([ids, texts], names=["ids", "decoded"])

    return both


def ids_text(ids: Column) -> Column:
    """Token ids as decimal text joined by commas."""
    return F.concat_ws(",", ids.cast("array<string>"))
