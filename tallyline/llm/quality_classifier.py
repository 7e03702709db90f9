"""Text quality scores learned from trusted positives and unlabelled text.

A logistic model minimises the non-negative unbiased risk of positive-unlabelled learning: the loss
that positives cause as negatives is taken off the loss of all unlabelled text as negatives, which
leaves the loss of the hidden negatives, and training steps back whenever that estimate drops below
zero. The estimate needs the share of positives in unlabelled text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.texts import WHITE, Slice, mixed, slices

# Rows of each kind that the model is fitted on, at most. Scoring covers all documents.
SAMPLE_ROWS = 10_000
STEPS = 3_000
BATCH = 500
DECAY = 1e-4
SEED = 7

_PUNCTUATION = b"#*$%&|<>!?.,;:\"'()[]{}-_/\\@=+~^"


def _classes() -> dict[str, np.ndarray]:
    """Byte sets whose share of a text is a feature."""
    byte = np.arange(256)
    sets = {"upper": (byte > 64) & (byte < 91), "digit": (byte > 47) & (byte < 58), "wide": byte > 127, "line": byte == 10}
    return sets | {chr(b): byte == b for b in _PUNCTUATION}


CLASSES = _classes()
FEATURES = [*CLASSES, "words", "word_length", "distinct_words", "same_as_before", "marked_words", "distinct_pairs"]


def features(part: Slice) -> np.ndarray:
    """One row of FEATURES per document; empty texts have zeros."""
    size = np.maximum(np.diff(part.starts), 1)
    counts = lambda flags, at: np.diff(np.concatenate(([0], np.cumsum(flags)))[at])
    columns = [np.sqrt(counts(chosen[part.data], part.starts) / size) for chosen in CLASSES.values()]
    start, end, first = part.words(WHITE)
    n = np.diff(first)
    some = np.maximum(n, 1)
    doc = np.repeat(np.arange(part.n), n)
    words = mixed(part.hashes(start, end) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    new = np.zeros(len(words), bool)
    new[np.unique(words, return_index=True)[1]] = True
    pairs = mixed(words[1:] * np.uint64(31) + words[:-1])
    fresh = np.zeros(len(words), bool)
    fresh[np.unique(pairs, return_index=True)[1]] = True
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    last = part.data[end - 1] if len(end) else np.zeros(0, np.uint8)
    marked = np.isin(last, np.frombuffer(b"#*$%&!|", np.uint8))
    columns += [
        np.log1p(n) / 10,
        counts(~WHITE[part.data], part.starts) / some / 20,
        counts(new, first) / np.sqrt(some) / 10,
        counts(again, first) / some,
        counts(marked, first) / some,
        counts(fresh, first) / some,
    ]
    return np.column_stack(columns).astype(np.float32)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights of a logistic model (the last one is the constant) under the non-negative PU risk.

    Features are brought to one scale for training, and the weights back to the scale given.
    """
    rng = np.random.default_rng(SEED)
    centre = unlabelled.mean(axis=0, dtype=np.float64)
    spread = unlabelled.std(axis=0, dtype=np.float64)
    spread[spread < 1e-6] = np.inf  # the same in every text: no weight
    scaled = lambda x: np.column_stack(((x - centre) / spread, np.ones(len(x))))
    positive, unlabelled = scaled(positive), scaled(unlabelled)
    weights = np.zeros(positive.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    for step in range(1, STEPS + 1):
        p = positive[rng.integers(len(positive), size=BATCH)]
        u = unlabelled[rng.integers(len(unlabelled), size=BATCH)]
        at_p, at_u = chance(p), chance(u)
        # gradients of the log loss: positives as positives, and both kinds as negatives
        as_positive = p.T @ (at_p - 1) / BATCH
        as_negative = u.T @ at_u / BATCH - prior * (p.T @ at_p) / BATCH
        hidden = -np.log1p(-at_u + 1e-12).mean() + prior * np.log1p(-at_p + 1e-12).mean()
        slope = prior * as_positive + as_negative if hidden >= 0 else -as_negative
        slope = slope + DECAY * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights = weights - 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    slopes = weights[:-1] / spread
    return np.append(slopes, weights[-1] - slopes @ centre)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            values = pa.array(features(part).ravel())
            yield pa.record_batch(
                [
                    batch.column("kind").slice(part.first, part.n),
                    pa.FixedSizeListArray.from_arrays(values, len(FEATURES)).cast(pa.list_(pa.float32())),
                ],
                ["kind", "features"],
            )


def train_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit the model on documents (doc_id, text) and labels (doc_id, quality).

    Positives are labelled 1, unlabelled text is every document given; the share of positives is
    estimated from the labels. At most ``sample_rows`` of each kind are used, those whose hashed ids come first.
    Without labels of either kind of row, so also without documents, every text scores 0.5.
    """
    marks = labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    n, good = marks.agg(F.count("*"), F.sum("quality")).first()
    if not n or not good:
        return np.zeros(len(FEATURES) + 1)
    draw = F.xxhash64("doc_id", F.lit(SEED))
    first_of = lambda rows: rows.select("doc_id").orderBy(draw, "doc_id").limit(sample_rows)
    chosen = first_of(marks.where("quality = 1")).withColumn("kind", F.lit(1))
    chosen = chosen.unionByName(first_of(documents).withColumn("kind", F.lit(0)))
    # its size is bounded by sample_rows
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("kind", "text")
    sample = rows.mapInArrow(_featured, "kind int, features array<float>").toArrow()
    kind = sample["kind"].to_numpy()
    if not (kind == 1).any() or not (kind == 0).any():
        return np.zeros(len(FEATURES) + 1)
    values = sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit_positive_unlabelled(values[kind == 1], values[kind == 0], good / n)


def score_quality(documents: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every document; higher scores mean better text.

    Only the text is read. Null texts score as empty ones. Each input row gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                x = features(part).astype(np.float64) @ weights[:-1] + weights[-1]
                yield pa.record_batch(
                    [batch.column("doc_id").slice(part.first, part.n), pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))],
                    ["doc_id", "score"],
                )

    scored = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
