"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Only whole documents are labelled. Token labels are derived from them: a token of a toxic
document is labelled toxic if the word, or one of its beginnings, occurs in toxic documents far
more often than in clean ones. The field learns a weight for each such feature and how toxic
tokens follow each other; forward-backward then gives every token's probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import CACHED_LENGTH, slices, stored, without_cycle_search

SIGNS = ".,;:!?\"'()[]{}<>|*_-"


def features(token: str) -> list[str]:
    """The lower-cased word without surrounding signs, and its beginnings of 3 to 6 characters."""
    word = token.strip(SIGNS).lower()
    return [f"={word}", *(word[:n] for n in range(3, 7) if n <= len(word))] if word else []


@dataclass
class TokenField:
    """Weights of a chain with the tags 0 (clean) and 1 (toxic)."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray  # log weight of going from one tag (row) to the next (column)
    scale: tuple[float, float]  # slope and offset from a document's evidence to its log odds


def forward_backward(odds: np.ndarray, starts: np.ndarray, moves: np.ndarray,
                     with_pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Tag-1 probability of every token and, if asked for, of every tag pair of neighbours (n x 2 x 2).

    ``odds`` holds each token's log weight for tag 1 over tag 0 and ``starts`` marks the first
    tokens of documents. The chain is cut into about sqrt(n) blocks of equal length. A first
    pass multiplies each block's 2x2 matrices, all blocks at once; a short loop carries the
    messages from block to block; a second pass fills in the blocks, again all at once.
    """
    n = len(odds)
    width = max(1, int(np.sqrt(n)))
    blocks = -(-n // width)
    step = np.tile(np.exp(moves), (blocks * width, 1, 1))
    step[:n][starts] = 1.0
    step[n:] = 1.0
    weight = np.ones((blocks * width, 2))
    weight[:n, 1] = np.exp(np.clip(odds, -30, 30))
    matrix = (step * weight[:, None, :]).reshape(blocks, width, 2, 2)

    def messages(order: range, carried: range, forward: bool) -> np.ndarray:
        product = np.tile(np.eye(2), (blocks, 1, 1))
        for t in order:
            product = product @ matrix[:, t] if forward else matrix[:, t] @ product
            product /= product.sum(axis=(1, 2), keepdims=True)
        state = np.full((blocks, 2), 0.5)
        vector = np.array([0.5, 0.5])
        for block in carried:
            state[block] = vector
            vector = vector @ product[block] if forward else product[block] @ vector
            vector = vector / vector.sum()
        out = np.empty((blocks, width, 2))
        for t in order:
            if not forward:
                out[:, t] = state
            state = (state[:, None, :] @ matrix[:, t])[:, 0] if forward else (matrix[:, t] @ state[:, :, None])[:, :, 0]
            state /= state.sum(axis=1, keepdims=True)
            if forward:
                out[:, t] = state
        return out.reshape(-1, 2)

    ahead = messages(range(width), range(blocks), True)
    behind = messages(range(width - 1, -1, -1), range(blocks - 1, -1, -1), False)
    single = ahead * behind
    marginal = (single[:, 1] / single.sum(axis=1))[:n]
    if not with_pairs:
        return marginal, None
    before = np.vstack([[0.5, 0.5], ahead[:-1]])
    pairs = before[:, :, None] * matrix.reshape(-1, 2, 2) * behind[:, None, :]
    return marginal, (pairs / pairs.sum(axis=(1, 2), keepdims=True))[:n]


def train_field(texts: list[str], toxic: np.ndarray, marked: dict[str, float], rounds: int = 30) -> TokenField:
    """Fit the field to token labels by gradient ascent with adaptive steps (L2-regularised)."""
    index = {feature: i for i, feature in enumerate(marked)}
    known: dict[str, list[int]] = {}
    found, at, tags, starts, total = [], [], [], [], 0
    for text, label in zip(texts, toxic, strict=True):
        starts.append(total)
        for token in text.split():
            ids = known.get(token)
            if ids is None:
                ids = known[token] = [index[f] for f in features(token) if f in index]
            if ids:
                found += ids
                at += [total] * len(ids)
                if label:
                    tags.append(total)
            total += 1
    if not total:
        return TokenField({}, -10.0, np.zeros((2, 2)), (1.0, 0.0))
    first = np.zeros(total, dtype=bool)
    first[[s for s in starts if s < total]] = True
    truth = np.zeros(total)
    truth[tags] = 1
    inside = ~first[1:]
    moved = np.bincount((truth[:-1] * 2 + truth[1:]).astype(int)[inside], minlength=4).reshape(2, 2)
    found, at = np.array(found, dtype=np.int64), np.array(at, dtype=np.int64)
    theta = np.zeros(len(index) + 5)
    theta[-5] = -4.0
    steps, previous = np.full(len(theta), 0.5), np.zeros(len(theta))
    for _ in range(rounds):
        odds = np.bincount(at, theta[found], minlength=total) + theta[-5]
        marginal, pairs = forward_backward(odds, first, theta[-4:].reshape(2, 2), with_pairs=True)
        gap = truth - marginal
        gradient = np.concatenate([np.bincount(found, gap[at], minlength=len(index)), [gap.sum()],
                                   (moved - pairs[1:][inside].sum(axis=0)).ravel()]) - 0.1 * theta
        same = gradient * previous
        steps = np.clip(steps * np.where(same > 0, 1.3, np.where(same < 0, 0.4, 1.0)), 1e-4, 1.0)
        theta += np.sign(gradient) * steps
        previous = gradient
    return TokenField(dict(zip(index, theta, strict=False)), float(theta[-5]), theta[-4:].reshape(2, 2), (1.0, 0.0))


class TokenOdds(dict):
    """Log odds of tokens under a field; forgets all when ``limit`` tokens are held."""

    def __init__(self, field: TokenField, limit: int = 300_000):
        super().__init__()
        self.field, self.limit = field, limit

    def __missing__(self, token: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        weights = self.field.weights
        odds = self.field.bias + sum(weights.get(feature, 0.0) for feature in features(token))
        if len(token) <= CACHED_LENGTH:
            self[token] = odds
        return odds


def tagged(texts: list[str], odds: TokenOdds, limit: int = 250_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Marginals of all tokens of ``texts`` with the documents' ends, in runs of about ``limit`` tokens."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        tokens = text.split() or [""]
        parts.append(np.fromiter(map(odds.__getitem__, tokens), dtype=np.float64, count=len(tokens)))
        size += len(tokens)
        if size >= limit or i == len(texts) - 1:
            ends = np.cumsum([len(part) for part in parts])
            starts = np.zeros(size, dtype=bool)
            starts[0] = True
            starts[ends[:-1]] = True
            yield forward_backward(np.concatenate(parts), starts, odds.field.moves)[0], ends
            parts, size = [], 0


def evidence(marginals: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log odds of each document's most probable toxic token."""
    top = np.clip(np.maximum.reduceat(marginals, np.concatenate([[0], ends[:-1]])), 1e-9, 1 - 1e-9)
    return np.log(top / (1 - top))


def calibrate(field: TokenField, texts: list[str], toxic: np.ndarray) -> TokenField:
    """Fit the logistic curve from a document's evidence to its label (Newton steps)."""
    if not texts:
        return field
    x = np.concatenate([evidence(*part) for part in tagged(texts, TokenOdds(field))])
    design, beta = np.column_stack([x, np.ones(len(x))]), np.array([0.5, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2)
        beta = beta + np.linalg.solve(hessian, design.T @ (toxic - p) - beta * [1, 0.1])
    return TokenField(field.weights, field.bias, field.moves, (float(beta[0]), float(beta[1])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, max_texts: int = 1_000,
                 max_features: int = 20_000, max_text_bytes: int = 100_000) -> TokenField:
    """Fit the field to ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_labels`` labelled ids, chosen by their hash, decide which features mark
    toxicity (at most ``max_features``); a feature needs five toxic texts and a hundredth of them,
    equal texts counted once. The texts of ``max_texts`` of these ids, none longer than
    ``max_text_bytes``, train the field.
    Ids without a label or text are ignored; an id that is labelled twice is toxic if one
    label says so. Without any toxic example every score is near the base rate.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    sample = stored(docs.select("doc_id", "text").where(F.col("text").isNotNull())
                    .join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]), "labelled")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                seen.update((f, toxic) for f in {f for token in set(text.split()) for f in features(token)})
            if len(seen) > 500_000:
                yield counted(seen)
                seen.clear()
        yield counted(seen)

    def counted(seen: Counter) -> pa.RecordBatch:
        return pa.record_batch({"feature": pa.array([f for f, _ in seen], pa.string()),
                                "toxic": pa.array([t for _, t in seen], pa.int32()),
                                "n": pa.array(seen.values(), pa.int64())})

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    in_toxic, in_clean = F.col("t") / max(1, sizes.get(1, 0)), (F.col("c") + 0.5) / max(1, sizes.get(0, 0))
    marked = (sample.select("text", "toxic").mapInArrow(counts, "feature string, toxic int, n long")
              .groupBy("feature").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"),
                                      F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c"))
              .where((F.col("t") >= max(5, sizes.get(1, 0) // 100)) & (in_toxic > 20 * in_clean))
              .orderBy(F.desc("t"), "feature").limit(max_features).collect())
    rows = (sample.where(F.octet_length("text") <= max_text_bytes).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(max_texts)
            .select("text", "toxic").collect())
    texts, toxic = [row["text"] for row in rows], np.array([row["toxic"] for row in rows])
    return calibrate(train_field(texts, toxic, {row["feature"]: 0.0 for row in marked}), texts, toxic)


def toxicity(spark: SparkSession, field: TokenField, threshold: float = 0.5):
    """A column function from text to ``struct<score: double, spans: array<struct<start, end>>>``.

    ``score`` is the probability that the document is toxic; null and empty texts get that of a
    text without evidence. ``spans`` are the character offsets of tokens whose marginal reaches
    ``threshold``, neighbouring tokens joined.
    """
    shared = spark.sparkContext.broadcast((field.weights, field.bias, field.moves, field.scale))

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        odds = TokenOdds(TokenField(*shared.value))
        slope, offset = odds.field.scale
        for batch in slices(without_cycle_search(batches)):
            texts = [text or "" for text in batch.to_pylist()]
            scores, spans, done = [np.zeros(0)], [], 0
            for marginals, ends in tagged(texts, odds):
                scores.append(1 / (1 + np.exp(-np.clip(slope * evidence(marginals, ends) + offset, -30, 30))))
                toxic = marginals >= threshold
                first = 0
                for end in ends.tolist():
                    spans.append(offsets(texts[done], toxic[first:end]) if toxic[first:end].any() else [])
                    first, done = end, done + 1
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, kind)],
                                             names=["score", "spans"])

    return judge


def offsets(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Character spans of the marked tokens of a text."""
    spans: list[dict[str, int]] = []
    before = False
    for token, marked in zip(re.finditer(r"\S+", text), toxic.tolist(), strict=False):
        if marked and before:
            spans[-1]["end"] = token.end()
        elif marked:
            spans.append({"start": token.start(), "end": token.end()})
        before = marked
    return spans
