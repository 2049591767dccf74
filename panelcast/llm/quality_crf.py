"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features are character and word statistics of the line
itself and of its two neighbours; a chain weight rewards neighbours that agree.  With two
labels the forward and backward messages are log-odds, so whole batches of documents run
through the chain together, one line position at a time.  A document's score is the mean
marginal probability of "good", weighted by line length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import id_bucket, read

THRESHOLD = 0.3
HOLDOUT_FOLDS = 5
# Labelled documents the fit may use: the bound on what reaches the driver.
TRAINING_DOCUMENTS = 4000
_BATCH_BYTES = 1 << 21

# Byte classes counted per line.  Bytes above 0x7F belong to letters outside ASCII.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b".,;:'\"()-", b"!?",
            b" \t\r\x0b\x0c", b"{}[]\\/=+_@^~`", bytes(range(128, 256))]
_TABLES = np.stack([np.isin(np.arange(256), list(c)) for c in _CLASSES])
# A word's signature is the sum of its bytes' codes: equal for equal words.
_CODES = np.random.default_rng(7).integers(1, 2**40, 256) * ~(_TABLES[5] | (np.arange(256) == 10))


@dataclass(frozen=True)
class LineModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    agree: float


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, byte lengths, lines per document) of all lines of ``texts``.

    An empty text is one empty line, so every document has a score.
    """
    lines_of = np.array([t.count("\n") + 1 for t in texts])
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8"), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts
    full = np.maximum(size, 1)

    def per_line(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int64) if len(starts) else np.zeros(0)

    counts = [per_line(table[data]) for table in _TABLES]
    blank = _TABLES[5][data] | (data == 10)
    begins = ~blank & np.concatenate([[True], blank[:-1]])
    words, echoes = np.flatnonzero(begins), np.zeros(len(data), bool)
    if len(words):
        signature = np.add.reduceat(_CODES[data], words)
        echoes[words[1:][signature[1:] == signature[:-1]]] = True
    word_starts, echoes = per_line(begins), per_line(echoes)
    repeats = per_line(np.concatenate([[False], data[1:] == data[:-1]]))
    columns = [c / full for c in counts] + [
        repeats / full, echoes / np.maximum(word_starts, 1), np.log1p(size),
        np.minimum(size / np.maximum(word_starts, 1), 30), size == 0]
    own = np.column_stack(columns)
    first = np.cumsum(lines_of) - lines_of
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = own[first]
    after[first + lines_of - 1] = own[first + lines_of - 1]
    return np.hstack([own, before, after, np.ones((len(own), 1))]), size, lines_of


def _pass(log_odds: np.ndarray, agree: float) -> np.ndarray:
    """Message to the neighbouring line from a line with these log-odds of being good."""
    return np.logaddexp(log_odds + agree, 0) - np.logaddexp(log_odds, agree)


def chain(scores: np.ndarray, lines_of: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of every line, each with the line's own score."""
    first = np.cumsum(lines_of) - lines_of
    order = np.argsort(-lines_of, kind="stable")
    first, length = first[order], lines_of[order]
    forward, backward = scores.copy(), scores.copy()
    alive = np.searchsorted(-length, -np.arange(1, length.max(initial=0)), side="left")
    for t, n in enumerate(alive, start=1):
        at, last = first[:n] + t, first[:n] + length[:n] - 1 - t
        forward[at] += _pass(forward[at - 1], agree)
        backward[last] += _pass(backward[last + 1], agree)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(texts: list[str], good: list[int], steps: int = 400, decay: float = 1e-3) -> LineModel:
    """Maximum conditional likelihood; every line of a training text has its text's label.

    Without both labels among the texts the model is neutral in all features and scores
    every document by the share of good texts (one half when there are none).
    """
    if len(set(good)) < 2:
        x = line_features([""])[0]
        share = (sum(good) + 0.5) / (len(good) + 1)
        weights = np.zeros(x.shape[1])
        weights[-1] = np.log(share / (1 - share))
        return LineModel(np.zeros(x.shape[1]), np.ones(x.shape[1]), weights, 0.0)
    x, _, lines_of = line_features(texts)
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    center[-1], scale[-1] = 0, 1
    x = (x - center) / scale
    label = np.repeat(np.asarray(good, float), lines_of)
    per_line = np.repeat(1 / lines_of, lines_of) / len(texts)   # a long text counts as one
    inner = np.ones(len(x), bool)
    inner[np.cumsum(lines_of) - lines_of] = False
    inner = np.flatnonzero(inner)
    theta, mean, square = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        scores, agree = x @ theta[:-1], theta[-1]
        forward, backward = chain(scores, lines_of, agree)
        gap = (label - _sigmoid(forward + backward - scores)) * per_line
        f, b = forward[inner - 1], backward[inner]
        same = _sigmoid(agree + np.logaddexp(0, f + b) - np.logaddexp(f, b))
        gradient = np.append(x.T @ gap, ((1 - same) * per_line[inner]).sum()) - decay * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return LineModel(center, scale, theta[:-1], float(theta[-1]))


def score(texts: list[str], model: LineModel) -> np.ndarray:
    """Length-weighted mean marginal of "good" per text."""
    if not texts:
        return np.zeros(0)
    x, size, lines_of = line_features(texts)
    scores = ((x - model.center) / model.scale) @ model.weights
    forward, backward = chain(scores, lines_of, model.agree)
    weight, first = size + 1e-9, np.cumsum(lines_of) - lines_of
    good = _sigmoid(forward + backward - scores) * weight
    return np.clip(np.add.reduceat(good, first) / np.add.reduceat(weight, first), 0, 1)


def _batches(texts: pd.Series) -> list[list[str]]:
    """Runs of texts of about _BATCH_BYTES, so that a task's arrays stay small."""
    out, size = [[]], 0
    for text in texts:
        if size > _BATCH_BYTES:
            out.append([])
            size = 0
        out[-1].append(text or "")
        size += len(text or "")
    return out


def quality_score(text: Column, model: LineModel) -> Column:
    """Score from 0 to 1 as a column; a null text scores as an empty one."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([score(b, model) for b in _batches(texts)]))
    return scored(text)


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on at most ``limit`` labelled documents outside the held-out fold.

    Labels are chosen by a hash of their id.  Rows with a null id or label are left out;
    of repeated ids the largest label and the smallest text count.
    """
    known = (labels.where(id_bucket(F.col("doc_id"), HOLDOUT_FOLDS) != 0)
             .where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(known), "doc_id").groupBy("doc_id")
            .agg(F.min("text").alias("text"), F.first("good").alias("good"))
            .orderBy("doc_id").collect())
    return fit([r["text"] for r in rows], [r["good"] for r in rows])


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``; columns stay."""
    return docs.where(quality_score(F.col("text"), train(docs, labels)) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, with its fold."""
    docs = read(spark, data_dir, "documents")
    model = train(docs, read(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", (id_bucket(F.col("doc_id"), HOLDOUT_FOLDS) == 0).alias("held_out"),
        quality_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
