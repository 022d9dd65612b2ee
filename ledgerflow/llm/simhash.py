"""Near duplicates by SimHash fingerprints, linked through a self-join of binary tries.

Two 64-bit fingerprints that differ in at most k bits agree in one of k + 1 bands of bits. For
every band the fingerprints are dealt out by that band's value, and each task joins the trie of
its fingerprints with itself: node pairs go down together, collect differing bits, and are
dropped once these exceed k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import byte_values, numbered, slices, stored
from ledgerflow.llm.components import components

BITS = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in over half of their XXH64 hashes (seed 42).

    A-Z count as a-z, words end at ASCII white space, repeated shingles count each time. A text
    with fewer words has one shingle of them all, one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[:count].tolist(), last.tolist(), strict=True)],
                      dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, count, 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def trie_links(keys: np.ndarray, top: int, budget: int, portion: int = 16_384) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of sorted 64-bit ``keys`` with equal leading ``top`` bits and at most ``budget`` different bits.

    A trie node is a range of the sorted keys. Up to ``portion`` node pairs of one depth are
    handled at once, the deepest first, so that few wait; pairs of small nodes are compared key by
    key. The caller may send back the root of every key's group, as far as links have connected
    it: node pairs within one group are then left out.
    """
    head = keys >> np.uint64(BITS - top)
    edges = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1], [True]]))
    low, high = edges[:-1], edges[1:]
    waiting = [(top, np.column_stack([low, high, low, high, np.zeros(len(low), dtype=np.int64)]))]
    root, changes = None, None
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > portion:
            waiting.append((depth, pairs[portion:]))
            pairs = pairs[:portion]
        a, b, c, d, spent = pairs.T
        if root is not None:
            pairs = pairs[(changes[a] != changes[b - 1]) | (changes[c] != changes[d - 1]) | (root[a] != root[c])]
            a, b, c, d, spent = pairs.T
        small = ((b - a) * (d - c) <= 64) | (depth == BITS)
        if small.any():
            first, last, other, end, _ = pairs[small].T
            size = (last - first) * (end - other)
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            across = np.repeat(end - other, size)
            i = np.repeat(first, size) + inner // across
            j = np.repeat(other, size) + inner % across
            near = (i < j) & (np.bitwise_count(keys[i] ^ keys[j]) <= budget)
            connected = yield i[near], j[near]
            if connected is not None:
                root, changes = connected, np.concatenate([[0], np.cumsum(connected[1:] != connected[:-1])])
            a, b, c, d, spent = pairs[~small].T
        if not len(a):
            continue
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)

        def middle(begin: np.ndarray, end: np.ndarray, bit: np.uint64 = bit) -> np.ndarray:
            """Where the node's second child begins."""
            return np.clip(np.searchsorted(keys, keys[begin] & ~(bit - np.uint64(1)) | bit), begin, end)

        m, n = middle(a, b), middle(c, d)
        apart = a != c
        pairs = np.concatenate([np.column_stack([a, m, c, n, spent]), np.column_stack([m, b, n, d, spent]),
                                np.column_stack([a, m, n, d, spent + 1]),
                                np.column_stack([m, b, c, n, spent + 1])[apart]])
        pairs = pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (pairs[:, 4] <= budget)]
        if len(pairs):
            waiting.append((depth + 1, pairs))


def merged(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each key the smallest key of its group, after the links ``i``, ``j`` join groups of ``root``."""
    while True:
        new = root.copy()
        np.minimum.at(new, root[i], root[j])
        np.minimum.at(new, root[j], root[i])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_groups(keys: np.ndarray, top: int, budget: int, held_links: int = 1_000_000) -> np.ndarray:
    """For each of the sorted ``keys`` the smallest key that links (see ``trie_links``) lead to.

    At most about ``held_links`` links are held at a time, however many a dense group has.
    """
    root = np.arange(len(keys))
    search = trie_links(keys, top, budget)
    held, count, connected = [], 0, None
    while True:
        try:
            found = search.send(connected)
        except StopIteration:
            break
        held.append(found)
        count += len(found[0])
        connected = None
        if count >= held_links:
            root = connected = merged(root, *map(np.concatenate, zip(*held, strict=True)))
            held, count = [], 0
    return merged(root, *map(np.concatenate, zip(*held, strict=True))) if held else root


@dataclass
class Band:
    """Bits that are turned to the front: ``width`` from ``begin`` on, then ``inner_width`` of the others."""

    begin: int
    width: int
    inner_begin: int = 0
    inner_width: int = 0

    @property
    def top(self) -> int:
        return self.width + self.inner_width

    def turn_others(self, keys: np.ndarray, left: int) -> np.ndarray:
        others = BITS - self.width
        mask = np.uint64((1 << others) - 1)
        low = keys & mask
        return keys & ~mask | (low << np.uint64(left) | low >> np.uint64(others - left)) & mask

    def turned(self, prints: np.ndarray) -> np.ndarray:
        keys = prints << np.uint64(self.begin) | prints >> np.uint64(BITS - self.begin) if self.begin else prints
        return self.turn_others(keys, self.inner_begin) if self.inner_begin else keys

    def back(self, keys: np.ndarray) -> np.ndarray:
        keys = self.turn_others(keys, BITS - self.width - self.inner_begin) if self.inner_begin else keys
        return keys << np.uint64(BITS - self.begin) | keys >> np.uint64(self.begin) if self.begin else keys


def bands_of(budget: int) -> list[Band]:
    """The ``budget`` + 1 bands of all bits, then for each of them as many bands of the other bits."""
    def cut(bits: int) -> list[tuple[int, int]]:
        edges = np.linspace(0, bits, budget + 2).astype(int).tolist()
        return [(begin, end - begin) for begin, end in zip(edges, edges[1:], strict=False)]

    outer = cut(BITS)
    return [Band(*band) for band in outer] + [Band(*band, *inner) for band in outer for inner in cut(BITS - band[1])]


def dealt(prints: DataFrame, budget: int, group_rows: int) -> DataFrame:
    """Each ``fingerprint`` once for every band (``band``, its bits' ``value``, and all bits ``turned``).

    Where more than ``group_rows`` fingerprints share a band's value, they are dealt out by bands of
    the other bits instead: two of them within ``budget`` bits agree in one of these as well.
    """
    bands = bands_of(budget)

    def banded(crowded: dict[int, list[int]]):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                prints = batch.column(0).to_numpy().view(np.uint64)
                for outer in range(budget + 1):
                    value = bands[outer].turned(prints) >> np.uint64(BITS - bands[outer].top)
                    split = np.isin(value.view(np.int64), np.array(crowded.get(outer, []), dtype=np.int64))
                    first = (budget + 1) * (outer + 1)
                    for band in (outer, *(range(first, first + budget + 1) if split.any() else ())):
                        turned = bands[band].turned(prints[~split if band == outer else split])
                        value = turned >> np.uint64(BITS - bands[band].top)
                        yield pa.record_batch({"band": pa.array(np.full(len(turned), band, dtype=np.int32)),
                                               "value": pa.array(value.view(np.int64)), "turned": pa.array(turned.view(np.int64))})

        return prints.select("fingerprint").mapInArrow(rows, "band int, value long, turned long")

    crowded: dict[int, list[int]] = {}
    if prints.count() > group_rows:
        # At most one value in ``group_rows`` fingerprints of each band, so the list is short.
        for band, value, _ in banded({}).groupBy("band", "value").count().where(F.col("count") > group_rows).collect():
            crowded.setdefault(band, []).append(value)
    return banded(crowded)


def near_links(prints: DataFrame, budget: int, slab: int = 2_000_000, group_rows: int = 1_000_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``budget`` bits.

    Every link between two fingerprints is found; a task reports each linked group of its
    band as a star, which keeps the groups connected without listing all pairs. Groups of over
    ``group_rows`` fingerprints are spread over several tasks (see ``dealt``).
    """
    bands = bands_of(budget)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join whole groups of equal band and value, about ``slab`` fingerprints at a time."""
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.column_stack([batch.column(i).to_numpy() for i in range(3)]))
            if sum(map(len, held)) >= slab:
                rows = np.concatenate(held)
                tail = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
                cut = int(tail[-1]) + 1 if len(tail) else 0
                yield from links(rows[:cut])
                held = [rows[cut:]]
        if held:
            yield from links(np.concatenate(held))

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for band in np.unique(rows[:, 0]).tolist():
            keys = np.sort(rows[rows[:, 0] == band, 2].view(np.uint64))
            root = linked_groups(keys, bands[band].top, budget)
            linked = np.flatnonzero(root != np.arange(len(keys)))
            back = bands[band].back(keys)
            yield pa.record_batch({"a": pa.array(back[linked].view(np.int64)),
                                   "b": pa.array(back[root[linked]].view(np.int64))})

    return (dealt(prints, budget, group_rows).repartition("band", "value").sortWithinPartitions("band", "value")
            .mapInArrow(joined, "a long, b long"))


def near_groups(docs: DataFrame, shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (``row_id`` unique, ``doc_id``, ``text``).

    Returns ``row_id``, ``doc_id``, ``fingerprint`` (long), ``component_id`` and ``kept``. Rows are linked
    when their fingerprints differ in at most ``max_bits`` bits, and groups are what links
    reach. ``component_id`` is the smallest doc_id of the group (null if it has none); the first
    row with that id is the one kept. Null texts count as empty.
    """

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array(np.array([fingerprint(text, shingle) for text in byte_values(batch)],
                                    dtype=np.uint64).view(np.int64))

    rows = stored(docs.select("row_id", "doc_id", prints("text").alias("fingerprint")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_id")).alias("first")
    distinct = stored(rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    groups = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = stored(distinct.join(groups, "fingerprint", "left")
                   .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first"), "named")
    firsts = named.groupBy("component").agg(F.min("first").alias("keep"))
    kept = named.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "keep")
    return (rows.join(kept, "fingerprint")
            .select("row_id", "doc_id", "fingerprint", F.col("keep.doc_id").alias("component_id"),
                    (F.col("row_id") == F.col("keep.row_id")).alias("kept")))


def without_near_copies(docs: DataFrame, shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` (with ``doc_id`` and ``text``) that stay, one of each near-duplicate group."""
    rows = numbered(docs)
    groups = near_groups(rows.select("row_id", "row.doc_id", "row.text"), shingle, max_bits)
    return rows.join(groups.where("kept").select("row_id"), "row_id", "left_semi").select("row.*")
