"""From raw documents to training tokens: filter, de-duplicate, mix and encode a corpus.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step
before it kept and the source directory, and returns the documents that go on, with their
columns unchanged; the last returns tokens instead.  :func:`run` writes every step's result to
the shared folder and reads it back, so a lost executor never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finspark.llm import bpe, exact_dedup, language_id, mixing, near_dedup
from finspark.llm.common import in_fold, lower_ascii, materialise, read_source


#: A shorter text shows too little of its language to be rejected for it.
JUDGED_CHARS = 20


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages: those without a letter go, and those that
    the classifier finds unlike all of them, unless they are too short to tell.  Where no
    language is known, all with letters stay."""
    held_out = in_fold("doc_id", 7, 3)
    model = language_id.fit(docs.where(~held_out))
    if model is None:
        return docs.where(language_id.has_letter(F.col("text")))
    found = language_id.language(docs, model)
    least = language_id.least_score(docs.where(held_out), model)
    likely = (found["score"] >= least) | (F.length("text") < JUDGED_CHARS)
    return docs.where((found["lang"] != language_id.UNDETERMINED) & likely)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of equal texts: one with the largest id.  Each row is decided
    by its own text, also where rows share an id or have none."""
    found = exact_dedup.exact_groups(docs).select(F.struct("doc_id", F.col("text_sha256").alias("text")).alias("key"), "kept")
    digest = F.sha2(lower_ascii(F.col("text")).cast("binary"), 256)
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", digest.alias("text")).alias("key"))
    return rows.join(found.where("not kept").select("key").distinct(), "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of near duplicates.  Rows are told apart by id and text."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"), "text")
    found = near_dedup.near_duplicates(rows, id_col="key")
    return rows.join(found.where("not kept").select("key").distinct(), "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, in an order that interleaves the sources by their target weights (the
    square root of their size)."""
    return mixing.in_mix_order(docs)


def with_stored_place(docs: DataFrame) -> DataFrame:
    """Documents read from files, with their ``position`` in the order in which they were written
    (from 0): a reader may take the files in any order."""
    part = F.struct(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("number"),
                    F.col("_metadata.file_name").alias("name"))
    placed = docs.select("*", part.alias("part"), F.col("_metadata.row_index").alias("index"))
    files = placed.groupBy("part").agg(F.count("*").alias("rows"))
    # One row per file.
    before = files.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    return placed.join(F.broadcast(before), "part").withColumn("position", F.col("before") + F.col("index"))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, the text they decode to, and the document's ``position`` in
    the mix.  The documents are read from files.  The ids are stored before they are decoded, so
    that an executor never holds the workers of both steps at once."""
    placed = with_stored_place(docs.select("doc_id", "text")).select(F.struct("doc_id", "position").alias("place"), "text")
    encoded = bpe.decode(materialise(bpe.encode(placed, id_col="place"), "token-ids"), id_col="place")
    return encoded.select("place.*", "ids", "text", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language identification", keep_identified),
    ("exact de-duplication", drop_copies),
    ("near de-duplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a source directory."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
