"""Language identification with a string kernel.

Two texts are as alike as the byte n-grams (one to three letters) that both contain: the
blended-spectrum presence kernel, normalised by the size of both sets.  The kernel against a
few landmark texts gives Nystroem features, on which kernel ridge regression learns one
scorer per language.  Scoring is a chain of matrix products over batches of texts.

Only the landmarks are chosen among a bounded number of texts; the weights are fitted to all
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm.common import add_parts, in_fold, read_source, spread
from finspark.llm.text_stream import TextStream, letter_table

UNDETERMINED = "und"
#: Slots that n-grams are hashed into.
SLOTS = 1 << 14
#: Texts whose presence vectors are built and multiplied at once.
BATCH = 128

_LETTERS = letter_table()


def presence(texts: list[str | None]) -> np.ndarray:
    """Which n-gram slots each whole text touches (texts x slots, 0 or 1)."""
    stream = TextStream(texts, _LETTERS)
    seen = np.zeros((stream.count + 1) * SLOTS, np.float32)
    for start, end, rows in stream.blocks():
        base = rows.astype(np.int64) * SLOTS
        gram = np.zeros(end - start, np.uint32)
        for n in range(3):
            gram = gram * np.uint32(257) + stream.data[start + n:end + n] + np.uint32(1)
            slot = gram * np.uint32(2654435761) >> np.uint32(18)
            seen[base + slot] = 1
    return seen.reshape(-1, SLOTS)[:-1]


def normalised(seen: np.ndarray) -> np.ndarray:
    return seen / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Landmark texts and, for each language, the weight of every landmark."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Share of each language (texts x languages; every row adds up to 1)."""
        kernel = normalised(presence(texts)) @ self.landmarks.T
        raw = np.exp(8 * (kernel @ self.weights).clip(-2, 2))
        return raw / raw.sum(1, keepdims=True)


def fit(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang", per_language: int = 256, landmarks: int = 256,
        ridge: float = 1e-2) -> LanguageModel | None:
    """Learn from all texts with a known language, every language counting the same.

    Landmarks are chosen among at most ``per_language`` texts of each language: ids are dealt
    into so many hash slices, and the first id of each slice is taken, which pre-aggregates
    whatever the size of a language.  Rows without language or without a letter are left out.
    None when nothing is left.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    draw = F.xxhash64("id")
    ids = (rows.groupBy("lang", F.pmod(draw, F.lit(per_language)).alias("slice"))
           .agg(F.min_by("id", draw).alias("id")).select("id", "lang"))

    @F.udf("binary")
    def packed(text: str) -> bytes:
        return np.packbits(presence([text]).astype(bool)).tobytes()

    # At most per_language ids for each language.
    sample = (rows.join(F.broadcast(ids), ["id", "lang"])
              .repartition(labelled.sparkSession.sparkContext.defaultParallelism)
              .select("lang", packed("text").alias("seen")).toPandas()
              .sort_values(["lang", "seen"]).drop_duplicates())
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    seen = np.unpackbits(np.frombuffer(b"".join(sample["seen"]), np.uint8)).reshape(len(sample), SLOTS)
    x = normalised(seen.astype(np.float32))
    # Landmarks alternate between the languages, each giving its share.
    turn = sample.groupby("lang").cumcount().to_numpy()
    chosen = x[np.argsort(turn, kind="stable")[:landmarks]]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    project = vectors[:, keep] / np.sqrt(values[keep])
    gram, means = np.zeros((len(chosen), len(chosen))), np.zeros((len(languages), len(chosen)))
    for i, sums in kernel_products(rows, languages, chosen):
        mean = sums.reshape(len(chosen) + 1, -1) / sums[-1]
        gram, means[i] = gram + mean[:-1, :-1], mean[-1, :-1]
    # Each text's target is 1 for its own language and -1 for the others.
    target = 2 * np.eye(len(languages)) - 1
    ridge_weights = np.linalg.solve(project.T @ gram @ project + ridge * np.eye(project.shape[1]),
                                    project.T @ means.T @ target)
    return LanguageModel(languages, chosen, (project @ ridge_weights).astype(np.float32))


def kernel_products(rows: DataFrame, languages: list[str], landmarks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each language, the sum over its texts of the outer product of (kernel against every
    landmark, 1) with itself.  The last number is the number of texts."""
    shared = rows.sparkSession.sparkContext.broadcast(landmarks)
    place = {lang: i for i, lang in enumerate(languages)}

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                kernel = normalised(presence(batch["text"].to_pylist())) @ shared.value.T
                kernel = np.column_stack([kernel, np.ones(len(kernel))])
                lang = np.array([place.get(name, -1) for name in batch["lang"].to_pylist()])
                for i in np.unique(lang[lang >= 0]).tolist():
                    sums[i] = sums.get(i, 0) + kernel[lang == i].T @ kernel[lang == i]
        for i, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([total.tobytes()])], ["part", "sums"])

    return add_parts(spread(rows.select("lang", "text")).mapInArrow(add, "part int, sums binary"), np.float64)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> Column:
    """Column expression: struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A null text, one without any letter, and every text when there is no model, gives
    language ``und`` with score 0.  Equal scores go to the alphabetically first language.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        langs, tops = [], []
        for start in range(0, len(texts), BATCH):
            scores = shared.value.scores(texts.slice(start, BATCH).to_pylist())
            langs += [shared.value.languages[i] for i in scores.argmax(1)]
            tops += scores.max(1).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(tops, pa.float64())],
                                          ["lang", "score"])

    return F.when(has_letter(F.col(text_col)), classify(F.col(text_col))).otherwise(nothing)


def least_score(labelled: DataFrame, model: LanguageModel, *, text_col: str = "text", lang_col: str = "lang") -> float:
    """Score below which a text is in none of the model's languages.

    It lies a quarter of the way from an even share, which a text like none of them gets, up
    to what 99 % of all these labelled texts reach; the model should not be fitted on them.  A
    text in two of the languages stays above it.  0 without such texts."""
    texts = labelled.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col)))
    # Four decimals keep the table of scores short, however many texts there are.
    counts = (texts.select(F.round(language(texts, model, text_col)["score"], 4).alias("score"))
              .groupBy("score").agg(F.count("*").alias("texts")))
    reached = counts.agg(F.percentile("score", F.lit(0.01), F.col("texts"))).first()[0]
    even = 1 / len(model.languages)
    return 0.0 if reached is None else even + (reached - even) / 4


def run_language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every whole text of ``documents``, learned from two thirds of the rows;
    ``held_out`` marks the rest."""
    docs = read_source(spark, source_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = fit(docs.where(~held_out))
    return (spread(docs).select("doc_id", held_out.alias("held_out"), language(docs, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
