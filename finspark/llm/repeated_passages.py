"""Passages that repeat across documents, found by seed and extend.

A *window* is a fixed number of successive words.  Its *anchor* is the smallest hash among the
ten-word sequences inside it (winnowing), so equal windows have equal anchors wherever they
stand, and successive windows mostly share one: a *stretch* is a run of windows with the same
anchor.  Three steps find every window that also starts in a document with a smaller id:

1. Documents meet on the anchors of their stretches.  An anchor that only one document has can
   be in no repeated window, which settles most of a corpus.
2. Stretches with the same words are one class.  All its documents but the first repeat the
   whole stretch, so copies are settled without being compared with each other.
3. Where stretches around one anchor differ, the first document of each class is extended
   window by window to both sides of the anchor, and the windows meet by their words.

No step pairs documents: a passage held by a third of all documents costs one row for each of
them.  Overlapping windows are removed together, which leaves maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm.common import materialise, read_source, spread
from finspark.llm.words import WordNumbers, blocks, mixed

MIN_WORDS = 50
SEED_WORDS = 10

#: A row of the input: its id, and a hash that tells texts with the same id apart.
ROW = ["id", "text_key"]


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` successive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:])


def stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of windows with the same anchor: the row, the first window's position (``start``),
    the number of ``windows``, the ``anchor`` and a digest of all words covered (``content``)."""
    seed = min(SEED_WORDS, min_words)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch, texts in blocks(batches):
            sizes = np.array([len(t) for t in texts])
            ids = numbers.of([w for t in texts for w in t])
            if len(ids) < min_words:
                continue
            code = np.zeros(len(ids) - seed + 1, np.uint64)
            for k in range(seed):
                code = mixed(code + ids[k:k + len(code)])
            anchor = lowest(code, min_words - seed + 1)
            text = np.repeat(np.arange(len(texts)), sizes)
            at = np.flatnonzero(text[:len(anchor)] == text[min_words - 1:])
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            new[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
            first = np.flatnonzero(new)
            windows = np.diff(first, append=len(at))
            begin, owner = at[first], text[at[first]]
            raw = memoryview(ids.tobytes())
            content = [hashlib.blake2b(raw[8 * b:8 * e], digest_size=16).digest()
                       for b, e in zip(begin.tolist(), (begin + windows + min_words - 1).tolist())]
            rows = batch.select(ROW).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array((begin - (np.cumsum(sizes) - sizes)[owner]).astype(np.int32)),
                 pa.array(windows.astype(np.int32)), pa.array(anchor[begin].view(np.int64)), pa.array(content)],
                [*ROW, "start", "windows", "anchor", "content"])

    return docs.mapInArrow(work, "id long, text_key long, start int, windows int, anchor long, content binary")


def extended(docs: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """Every window of the wanted stretches: the row, its position ``start`` and a digest of its
    words (``window``)."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch, texts in blocks(batches):
            for i, words in enumerate(texts):
                raw = memoryview(numbers.of(words).tobytes())
                starts = [s for x in batch["stretches"][i].as_py() for s in range(x["start"], x["start"] + x["windows"])]
                for part in range(0, len(starts), 1 << 16):
                    some = starts[part:part + (1 << 16)]
                    found = [hashlib.blake2b(raw[8 * s:8 * (s + min_words)], digest_size=16).digest() for s in some]
                    row = batch.select(ROW).take(pa.array(np.full(len(some), i)))
                    yield pa.RecordBatch.from_arrays([*row.columns, pa.array(some, pa.int32()), pa.array(found)],
                                                     [*ROW, "start", "window"])

    lists = wanted.groupBy(*ROW).agg(F.collect_list(F.struct("start", "windows")).alias("stretches"))
    return docs.join(lists, ROW).select(*ROW, "text", "stretches").mapInArrow(
        work, "id long, text_key long, start int, window binary")


def repeats(docs: DataFrame, min_words: int) -> DataFrame:
    """Word ranges (``start``, ``words``) of each row that repeat a document with a smaller id;
    ranges may overlap."""
    found = materialise(stretches(docs, min_words), "stretches")
    classes = found.groupBy("content").agg(F.first("anchor").alias("anchor"), F.min("id").alias("first"), F.max("id").alias("last"))
    met = classes.groupBy("anchor").agg(F.count("*").alias("classes"), F.min("first").alias("low"), F.max("last").alias("high"))
    classes = classes.join(met.where("low < high"), "anchor").select("content", "first", F.expr("classes > 1").alias("differ"))
    shared = materialise(found.join(classes, "content").select(*ROW, "start", "windows", "first", "differ")
                         .where("id > first or differ"), "shared")
    whole = shared.where("id > first").select(*ROW, "start", (F.col("windows") + min_words - 1).alias("words"))
    windows = materialise(extended(docs, shared.where("id = first"), min_words), "windows")
    firsts = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    single = windows.join(firsts, "window").where("id > first").select(*ROW, "start", F.lit(min_words).alias("words"))
    return whole.unionByName(single)


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Documents without the passages of ``min_words`` or more words that a document with a
    smaller id also has.

    Words are what stands between white space (blank, tab, line ends), compared unchanged.  Returns one row per
    input row: the id, ``kept_text`` (the remaining words joined by one blank), ``n_words``,
    ``n_removed`` and ``removed`` (maximal ranges of removed words, counted from 0).  Repeats
    are judged on the texts as they come in, not on what is left of them.

    A null text has no words.  A row with a null id keeps all its words, and others keep what
    only such a row repeats.  Rows repeated with the same id are one document, so they keep
    what they share with each other.  An empty table gives an empty result.  Other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    ranges = (repeats(rows.where("id is not null"), min_words).groupBy(*ROW)
              .agg(F.collect_set(F.struct("start", "words")).alias("ranges")))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            out: list[tuple] = []
            for words, found in zip(texts, batch["ranges"].to_pylist()):
                change = np.zeros(len(words) + 1, np.int64)
                for x in found or []:
                    change[x["start"]] += 1
                    change[x["start"] + x["words"]] -= 1
                gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
                edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
                kept, at = [], 0
                for begin, end in edges.tolist():
                    kept += words[at:begin]
                    at = end
                kept = b" ".join(kept + words[at:]).decode("utf-8")
                out.append((kept, len(words), int(gone.sum()), [{"start": b, "words": e - b} for b, e in edges.tolist()]))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "kept_text", "n_words", "n_removed", "removed"])

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.struct({"start": pa.int32(), "words": pa.int32()}))]
    return (rows.join(ranges, ROW, "left").select("id", "text", "ranges")
            .mapInArrow(work, "id long, kept_text string, n_words long, n_removed long, removed array<struct<start:int,words:int>>")
            .withColumnRenamed("id", id_col))


def run_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages of 50 words and more; texts as digests."""
    docs = spread(read_source(spark, source_dir, "documents").select("doc_id", "text"))
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
