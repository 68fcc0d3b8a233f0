"""Text quality classifier: logistic regression over hashed word n-grams, trained by FTRL-proximal updates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichgate.llm.words import WordHashes, mix
from enrichgate.session import ship_package

TOKEN = re.compile(r"\w+|[^\w\s]+")
BITS = 20
GOOD = 0.7  # texts scored at least this are kept
# The most labelled documents that training reads; among more, those whose id hashes lowest.
TRAINING_ROWS = 12_000


@dataclass
class Ftrl:
    """Follow-the-regularised-leader state of a logistic regression; weights follow from ``z`` and ``n``."""

    size: int = 1 << BITS
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01

    def __post_init__(self) -> None:
        self.z = np.zeros(self.size)
        self.n = np.zeros(self.size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        w = -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (sigmoid(w @ x) - label) * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def features(text: str | None, words: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text: words, pairs of neighbours, and how often words repeat at once; plus a constant.

    Values are the square roots of the n-grams' shares, so that long and short texts weigh the same.
    """
    h = words.of(TOKEN.findall((text or "").lower()))
    if not len(h):
        return np.zeros(1, np.int32), np.ones(1, np.float32)
    pairs = mix(h[:-1] * np.uint64(3) + h[1:])
    slots = (np.concatenate([h, pairs]) >> np.uint64(64 - BITS)).astype(np.int32)
    # A word said again, next or next but one, is one feature, whatever the word.
    again = np.repeat(np.int32([1, 2]), [np.sum(h[:-1] == h[1:]), np.sum(h[:-2] == h[2:])])
    at, count = np.unique(np.concatenate([slots, again]), return_counts=True)
    return np.append(at, np.int32(0)), np.append(np.sqrt(count / len(slots)), 1.0).astype(np.float32)


def train(texts: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, passes: int = 3) -> np.ndarray:
    """Weights learnt from ``texts`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1) in one task.

    At most ``most`` labelled documents are read.  Null labels and ids don't count; a repeated id counts once,
    with its least label and text.  The result doesn't depend on how the tables are partitioned; without
    labelled documents all weights are zero.
    """
    ship_package(texts.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, model = WordHashes(), Ftrl()
        rows = [(*features(t, words), y) for f in frames for t, y in zip(f["text"], f["label"], strict=True)]
        for _ in range(passes):
            for at, x, label in rows:
                model.learn(at, x, label)
        yield pd.DataFrame({"weights": [model.weights().astype("<f4").tobytes()]})

    known = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    chosen = known.withColumn("turn", F.xxhash64(F.col("doc_id").cast("string"))).orderBy("turn", "doc_id").limit(most)
    read = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label", "turn").agg(F.min("text").alias("text"))
    in_turn = read.repartition(1).sortWithinPartitions("turn", "doc_id").select("text", "label")
    found = in_turn.mapInPandas(run, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], "<f4") if found else np.zeros(1 << BITS, "<f4")


def score(texts: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` (0 to 1) for every row; null and empty texts get the score of no words."""
    return texts.select(id_column, scorer(texts, weights)(texts[text_column]).alias("score"))


def scorer(texts: DataFrame, weights: np.ndarray):
    """A column function from text to score, with the weights (a fixed 4 MB) sent to the executors once."""
    ship_package(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def run(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, w = WordHashes(), shared.value
        for texts in frames:
            scores = (sigmoid(w[at] @ x) for at, x in (features(t, words) for t in texts))
            yield pd.Series(scores, dtype="float64", index=texts.index)

    return run
