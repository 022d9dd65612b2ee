"""Phrases whose words keep company: frequent word sequences, scored by how rarely their parts part.

Phrases grow word by word. A phrase can only be frequent if the phrases without its last and without its first word are, so each round takes the
frequent phrases of one length as a double-array trie to every text: numpy advances all text
positions through it together, one word a level. Where a frequent phrase is followed by another,
the phrase that is one word longer is counted, so one round finds all frequent phrases of the next
length with their counts. Tries are built and broadcast in blocks of bounded size.

The column ``lang`` separates the texts: each language has its own counts. A null language is
``und``; a null or empty text has no words; an empty table gives no phrases. Repeated rows count
each time. Phrases never cross ``.,;:!?`` or a line break.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import byte_values, slices, stored

MAX_WORDS = 4
# Most phrases in one broadcast trie (about a hundred bytes each).
TRIE_PHRASES = 1_000_000
# Words that are looked at together, and the bytes of distinct words that a task remembers.
ROW_WORDS, HELD_BYTES = 1_000_000, 50_000_000

BREAK = b"\xff"  # no byte of a UTF-8 text
_PLAIN = bytes.maketrans(ascii_uppercase.encode() + b".,;:!?\n\x0b\x0c\r\t", ascii_lowercase.encode() + BREAK * 10 + b" ")
WORD_COLUMNS = [f"w{i}" for i in range(1, MAX_WORDS + 1)]


def spaced(text: bytes) -> bytes:
    """A text, A-Z in lower case, with spaces between its words and ``BREAK`` as a word where a phrase must end."""
    return text.translate(_PLAIN).replace(BREAK, b" " + BREAK + b" ")


def distinct_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The different words of spaced texts, and the place of every word of the texts among them.

    ``BREAK`` stands before each text and comes first among the words.
    """
    letters = np.frombuffer(b"".join(BREAK + b" " + text + b" " for text in texts), np.uint8)
    space = letters == ord(" ")
    letters = letters[~(space & np.roll(space, 1))]
    ends = np.flatnonzero(letters == ord(" ")) + 1
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(letters)]).dictionary_encode()
    return [word[:-1] for word in words.dictionary.to_numpy(zero_copy_only=False)], words.indices.to_numpy()


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, different words and words in order (see ``distinct_words``) of many texts at a time."""
    waiting: dict[str, list[bytes]] = {}
    held = 0
    for batch in slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), byte_values(batch.column("text"))):
            text = spaced(text)
            waiting.setdefault(lang, []).append(text)
            held += text.count(b" ") + 1
            if held >= ROW_WORDS:
                while waiting:
                    lang, texts = waiting.popitem()
                    yield lang, *distinct_words(texts)
                held = 0
    for lang, texts in waiting.items():
        yield lang, *distinct_words(texts)


def word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    """64-bit keys of words of a language."""
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return (keys ^ np.uint64(xxhash.xxh3_64_intdigest(lang, 1))).view(np.int64)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts per language, complete but in several rows where a task meets very many words."""
    counts: dict[str, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        while counts:
            lang, found = counts.popitem()
            del found[BREAK]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary()).cast(pa.string()),
                 pa.array(found.values(), pa.int64())], ["lang", "word", "n"])

    read = 0
    for lang, words, text in by_language(batches):
        counts.setdefault(lang, Counter()).update(dict(zip(words, np.bincount(text).tolist(), strict=True)))
        read += sum(map(len, words))
        if read + 150 * sum(map(len, counts.values())) > HELD_BYTES:
            yield from rows()
            read = 0
    yield from rows()


def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``lang``, ``word`` and ``n`` with the key of the word."""
    for batch in batches:
        keys = [word_keys(lang, [word])[0] for lang, word in zip(batch.column("lang").to_pylist(), byte_values(batch.column("word")))]
        yield batch.append_column("key", pa.array(keys, pa.int64()))


FREE, ROOT = -1, -2


class DoubleArray:
    """A trie of phrases of equal length in two arrays.

    The child of state ``s`` for symbol ``c`` is state ``base[s] + c``, if ``parent`` of that is ``s``.
    ``phrases`` has a row of word keys for each phrase; a symbol is the rank of a key among them.
    """

    def __init__(self, phrases: np.ndarray):
        self.phrases = phrases
        self.keys, symbols = np.unique(phrases, return_inverse=True)
        symbols = symbols.reshape(phrases.shape)
        self.base = np.zeros(len(self.keys), np.int64)
        self.parent = np.full(len(self.keys), ROOT, np.int64)
        self.first = np.zeros(len(self.keys), bool)
        states = symbols[:, 0]
        self.first[states] = True
        for column in range(1, phrases.shape[1]):
            states = self._add_children(states, symbols[:, column])
        self.phrase_of = np.full(len(self.base), -1, np.int64)
        self.phrase_of[states] = np.arange(len(phrases))

    def _grow(self, size: int) -> None:
        if size > len(self.base):
            more = max(size - len(self.base), len(self.base) // 4)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.parent = np.concatenate([self.parent, np.full(more, FREE, np.int64)])

    def _add_children(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Give every (parent, symbol) pair a state; returns the state of each pair."""
        edges, of_pair = np.unique(parents * len(self.keys) + symbols, return_inverse=True)
        above, symbol = np.divmod(edges, len(self.keys))
        heads = np.flatnonzero(np.diff(above, prepend=-1))
        sizes = np.diff(heads, append=len(above))
        start = np.flatnonzero(self.parent != FREE)[-1] + 1  # each level lies behind the last
        for group in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            children = symbol[heads[group]:heads[group] + sizes[group]] - symbol[heads[group]]
            start = self._place(above[heads[group]], symbol[heads[group]], children, start)
        alone = heads[sizes == 1]
        self._grow(start + len(edges))
        free = (np.flatnonzero(self.parent[start:] == FREE) + start)[:len(alone)]
        self.parent[free] = above[alone]
        self.base[above[alone]] = free - symbol[alone]
        return (self.base[above] + symbol)[of_pair]

    def _place(self, state: int, first: int, children: np.ndarray, start: int) -> int:
        """Put the children of ``state`` where all their places are free; returns the first free place."""
        at = start
        while True:
            self._grow(at + 4096 + children[-1])
            fits = np.arange(at, at + 4096)
            for child in range(0, len(children), 16):
                fits = fits[(self.parent[fits[:, None] + children[child:child + 16]] == FREE).all(axis=1)]
            if len(fits):
                break
            at += 4096
        self.parent[fits[0] + children] = state
        self.base[state] = fits[0] - first
        # Places that a parent could not use are given up in part, so that the search stays short.
        return start if at == start else start + 1024

    def ends(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text positions at which a phrase begins, and its row; ``symbols`` is -1 for other words."""
        at = np.flatnonzero((symbols >= 0) & self.first[symbols])
        states = symbols[at]
        for level in range(1, self.phrases.shape[1]):
            inside = at + level < len(symbols)
            at, states = at[inside], states[inside]
            following = symbols[at + level]
            targets = self.base[states] + following
            good = (following >= 0) & (targets >= 0) & (targets < len(self.parent))
            good[good] = self.parent[targets[good]] == states[good]
            at, states = at[good], targets[good]
        return at, self.phrase_of[states]


def longer_phrases(shared: Broadcast, only_trie: bool):
    """A function over texts: counts of the phrases that are one word longer than those of a trie and begin with one.

    If the trie holds all frequent phrases of its length, those without a frequent end are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        length = trie.phrases.shape[1]
        for lang, words, text in by_language(batches):
            keys = word_keys(lang, words)
            keys[0] = 0  # the break
            symbols = np.minimum(np.searchsorted(trie.keys, keys), len(trie.keys) - 1)
            symbols[trie.keys[symbols] != keys] = -1
            at, phrase = trie.ends(symbols[text])
            begins = np.zeros(len(text) + 1, bool)
            begins[at] = True
            inside = at + length < len(text)
            at, phrase = at[inside], phrase[inside]
            goes_on = begins[at + 1] if only_trie else text[at + length] != 0
            longer, n = np.unique(phrase[goes_on] * len(words) + text[at[goes_on] + length], return_counts=True)
            phrase, last = np.divmod(longer, len(words))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*trie.phrases[phrase].T, keys[last], n)],
                                             [*WORD_COLUMNS[:length + 1], "n"])

    return count


def phrase_counts(texts: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """Keys and counts of all phrases of one to ``MAX_WORDS`` words that occur ``min_count`` times.

    ``texts`` has ``lang`` and ``text``, ``words`` the ``key`` and count ``n`` of every frequent word.
    """
    spark = texts.sparkSession

    def padded(found: DataFrame, length: int) -> DataFrame:
        return found.select(*WORD_COLUMNS[:length], *(F.lit(0).cast("long").alias(c) for c in WORD_COLUMNS[length:]), "n")

    counted = [padded(words.withColumnRenamed("key", "w1"), 1)]
    for length in range(1, MAX_WORDS):
        phrases = counted[-1]
        blocks = -(-phrases.count() // TRIE_PHRASES)
        keys = WORD_COLUMNS[:length + 1]
        schema = ", ".join(f"{c} long" for c in [*keys, "n"])
        found, shared = spark.createDataFrame([], schema), []
        for block in range(blocks):
            mine = phrases.where(F.pmod(F.xxhash64(*WORD_COLUMNS), F.lit(blocks)) == block)
            columns = mine.select(*WORD_COLUMNS[:length]).toArrow().columns
            shared.append(spark.sparkContext.broadcast(DoubleArray(np.column_stack([c.to_numpy() for c in columns]))))
            found = found.union(texts.mapInArrow(longer_phrases(shared[-1], blocks == 1), schema))
        summed = found.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        counted.append(stored(padded(summed, length + 1), "phrases"))
        for trie in shared:
            trie.destroy()
    return reduce(DataFrame.union, counted)


def spelled(counted: DataFrame, words: DataFrame) -> DataFrame:
    """Counted phrases as word lists: ``lang``, ``words``, ``a``."""
    keys = F.filter(F.array(*WORD_COLUMNS), lambda key: key != 0)
    places = counted.select(F.struct(*WORD_COLUMNS).alias("keys"), "n", F.posexplode(keys).alias("place", "key"))
    return (places.join(words.select("key", "lang", "word"), "key").groupBy("keys", "n", "lang")
            .agg(F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("words"))
            .select("lang", "words", F.col("n").alias("a")))


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2_000, covered_pct: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of every language.

    ``docs`` needs ``text`` and ``lang``. A phrase that occurs ``a`` times and is cut into parts that
    occur ``l`` and ``r`` times scores two million times ``a / (l + r)``, cut to a whole number; its
    weakest cut counts, the earliest of several. A phrase goes if a longer frequent one around it
    occurs at least ``covered_pct`` percent as often. ``n`` is the number of words of the language.
    Equal scores rank by ``a``, then by the phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(texts.mapInArrow(count_words, "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    frequent = stored(words.where(F.col("n") >= min_count).mapInArrow(
        add_keys, "lang string, word string, n long, key long"), "frequent")
    phrases = stored(spelled(phrase_counts(texts, frequent, min_count), frequent), "phrases")
    size = F.size("words")
    candidates = phrases.where(size > 1)

    cut = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), F.slice("words", 1, k).alias("left"), F.slice("words", k + 1, size - k).alias("right")))
    cuts = candidates.select("lang", "words", "a", F.explode(cut).alias("cut")).select("lang", "words", "a", "cut.*")
    part = phrases.select("lang", F.col("words").alias("part"), F.col("a").alias("f"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(part.withColumnsRenamed({"part": side, "f": count}), ["lang", side])
    score = F.expr("(2000000BD * a) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))
    around = (candidates.where(size > 2).select("lang", F.explode(inner).alias("words"), "a")
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    kept = (scored.join(around, ["lang", "words"], "left")
            .where(F.coalesce(F.col("longer").cast("decimal(20,0)") * 100 < F.col("a") * F.lit(covered_pct), F.lit(True)))
            .select("lang", F.concat_ws(" ", "words").alias("phrase"), "a", "weakest.*"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
