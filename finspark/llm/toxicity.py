"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the risk of a classifier is estimated without any
confirmed clean text.  With the class prior p (the share of toxic texts), the risk on clean
text equals the risk of calling unlabelled text clean less p times the same risk on toxic
examples.  Where that difference turns negative the classifier has begun to memorise the
examples, and the step is taken back (Kiryo et al., 2017).

Features are the presence of words and of word beginnings, so inflected forms are caught.
Only fitting uses a bounded sample; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm.common import in_fold, read_source, spread
from finspark.llm.text_stream import TextStream, letter_table

#: Lengths in bytes of the word beginnings used as features, and the length up to which
#: words are told apart.
PREFIXES, WORD_BYTES = (4, 5, 6, 7, 8, 9), 12

_LETTERS = letter_table()


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text rows and 32-bit feature hashes, repeats included, block by block."""
    stream = TextStream(texts, _LETTERS)
    for start, end, rows in stream.blocks():
        here = stream.data[start:end] != 0x20
        before = np.concatenate([[start > 0 and stream.data[start - 1] != 0x20], here[:-1]])
        first = np.flatnonzero(here & ~before)
        row, first = rows[first], first + start
        code = np.zeros(len(first), np.uint32)
        alive = np.ones(len(first), bool)
        for k in range(WORD_BYTES):
            byte = stream.data[first + k]
            alive &= byte != 0x20
            code = np.where(alive, (code + byte + np.uint32(1)) * np.uint32(0x9E3779B1), code)
            code ^= code >> np.uint32(15) if k == WORD_BYTES - 1 else np.uint32(0)
            if k + 1 in PREFIXES:
                yield row[alive], code[alive] ^ np.uint32(0x5BD1E995)
        yield row, code


@dataclass
class ToxicityModel:
    """Linear classifier over the presence of a few chosen features (sorted hashes)."""

    chosen: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)  # most features are ruled out by one look here
        self.maybe[self.chosen >> 12] = True

    def present(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text row, chosen feature) pairs."""
        pairs = [np.empty(0, np.int64)]
        size = max(1, len(self.chosen))
        for row, code in features(texts):
            hit = self.maybe[code >> 12]
            row, code = row[hit], code[hit]
            at = np.searchsorted(self.chosen, code).clip(max=size - 1)
            same = self.chosen[at] == code if len(self.chosen) else np.zeros(len(at), bool)
            pairs.append(np.unique(row[same].astype(np.int64) * size + at[same]))
        return np.divmod(np.unique(np.concatenate(pairs)), size)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        row, feature = self.present(texts)
        raw = self.bias + np.bincount(row, self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-raw.clip(-30, 30)))


def nnpu_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, *, steps: int = 800,
             rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative PU risk of the logistic loss."""
    x = np.vstack([positive, unlabelled]).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    n = len(positive)
    weights = np.zeros(x.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        raw = x @ weights.astype(np.float32)
        p = 1 / (1 + np.exp(-raw.clip(-30, 30)))
        called_clean = np.logaddexp(0, raw)  # loss of calling a text clean
        clean_risk = called_clean[n:].mean() - prior * called_clean[:n].mean()
        toward_clean = np.concatenate([-prior * p[:n] / n, p[n:] / (len(x) - n)])
        toward_toxic = np.concatenate([prior * (p[:n] - 1) / n, np.zeros(len(x) - n)])
        slope = x.T @ ((toward_toxic + toward_clean) if clean_risk >= 0 else -toward_clean).astype(np.float32)
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, toxic_ids: DataFrame, prior: float, *, id_col: str = "doc_id",
        text_col: str = "text", positives: int = 2000, unlabelled: int = 4000,
        max_features: int = 1024) -> ToxicityModel:
    """Learn from confirmed toxic documents (``toxic_ids``: their ids) and unlabelled text.

    The sample is the ``positives`` toxic documents and ``unlabelled`` documents of any kind
    with the smallest id hashes.  Features are those that the toxic examples hold clearly
    more often than unlabelled text.  Without toxic examples every text scores ``prior``.
    """
    def first(ids: DataFrame, n: int, toxic: bool) -> DataFrame:
        return (ids.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(n)
                .withColumn("toxic", F.lit(toxic)))

    prior = min(max(prior, 1e-4), 0.5)
    sample = first(toxic_ids, positives, True).unionAll(first(docs, unlabelled, False))

    @F.udf("binary")
    def hashes(text: str) -> bytes:
        return np.unique(np.concatenate([code for _, code in features([text])])).tobytes()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most positives + unlabelled ids.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    rows = (texts.join(F.broadcast(sample), "id").repartition(cores)
            .select("toxic", hashes("text").alias("codes")).toPandas())
    codes = [np.frombuffer(c, np.uint32) for c in rows.pop("codes")]
    toxic = rows["toxic"].to_numpy(dtype=bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.empty(0, np.uint32), np.zeros(1), float(np.log(prior / (1 - prior))))

    def counts(kind: bool) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([c for c, t in zip(codes, toxic) if t == kind]), return_counts=True)

    seen, in_toxic = counts(True)
    usual, in_usual = counts(False)
    at = np.searchsorted(usual, seen).clip(max=len(usual) - 1)
    other = np.where(usual[at] == seen, in_usual[at], 0)
    n, m = toxic.sum(), (~toxic).sum()
    share = (in_toxic + other) / (n + m)
    gap = (in_toxic / n - other / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-12)
    best = np.argsort(-gap, kind="stable")[:max_features]
    chosen = np.sort(seen[best[(gap[best] > 4) & (in_toxic[best] >= 5)]])
    if not len(chosen):
        return ToxicityModel(chosen, np.zeros(1), float(np.log(prior / (1 - prior))))
    x = np.stack([np.isin(chosen, c, assume_unique=True) for c in codes])
    return ToxicityModel(chosen, *nnpu_fit(x[toxic], x[~toxic], prior))


def toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """Column expression: the probability that each whole text is toxic.  A null or empty
    text gets the score of a text without any telling word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([
            shared.value.scores(texts.slice(start, 256).to_pylist())
            for start in range(0, len(texts), 256)] or [np.empty(0)]))

    return score(F.col(text_col))


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every whole text of ``documents``, learned from three quarters of the rows;
    ``held_out`` marks the rest.  The class prior is the toxic share of the labelled rows."""
    docs = read_source(spark, source_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    labels = read_source(spark, source_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit(docs.where(~held_out), labels.where("toxic = 1"), prior)
    return (spread(docs).select("doc_id", held_out.alias("held_out"), toxicity(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
