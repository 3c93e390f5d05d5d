"""Approximate nearest neighbours with balanced posting lists.

Vectors are filed in posting lists around centroids.  The centroids come from balanced
bisection of a bounded sample, so lists are of similar length, and a vector near a border is
filed in every list that is almost as near as the nearest.  A query finds its closest
centroids by walking an in-memory neighbour graph, keeps those within a distance ratio of the
best one, and is compared with every vector of the lists that remain.  The number of lists
searched grows with the number of lists, so recall does not fall as the table grows.

Equal vectors are filed once, with their smallest ids, so copies neither crowd a list nor
multiply comparisons; longer lists are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from finspark.llm.common import materialise, read_source

#: Distinct vectors that a posting list aims at, and the most lists there are.
LIST_LENGTH, MAX_LISTS = 256, 2048
#: Vectors that the centroids are fitted on.
SAMPLE = 32_768
#: Vectors, and queries, that are compared in one group.
BLOCK = 2048


@dataclass
class CentroidGraph:
    """Centroids with links between neighbours, searched best-first."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, sample: np.ndarray, lists: int, degree: int = 16) -> CentroidGraph:
        """Bisect the sample, always cutting the largest part at the median of its main
        spread, and link each centroid to its nearest ones."""
        parts = [np.arange(len(sample))]
        while len(parts) < min(lists, len(sample)):
            rows = parts.pop(int(np.argmax([len(p) for p in parts])))
            x = sample[rows] - sample[rows].mean(0)
            axis = x[np.argmax((x ** 2).sum(1))]
            for _ in range(8):
                axis = x.T @ (x @ axis)
                axis /= np.linalg.norm(axis) + 1e-30
            order = np.argsort(x @ axis, kind="stable")
            parts += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        centroids = np.stack([sample[p].mean(0) for p in parts])
        near = np.argsort(squared(centroids, centroids), 1, kind="stable")
        entries = np.linspace(0, len(parts) - 1, int(np.ceil(np.sqrt(len(parts))))).astype(int)
        return cls(centroids, near[:, 1:degree + 1], np.unique(entries))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of about the ``width`` nearest centroids of each vector, nearest
        first; places that no centroid fills have an infinite distance."""
        if 4 * width >= len(self.centroids):  # a walk would visit most centroids
            gaps = squared(vectors, self.centroids)
            ids = np.argsort(gaps, 1, kind="stable")[:, :width]
            return ids, np.sqrt(np.take_along_axis(gaps, ids, 1))
        n, rows = len(vectors), np.arange(len(vectors))[:, None]
        ids = np.broadcast_to(self.entries, (n, len(self.entries)))
        far = squared(vectors, self.centroids[self.entries])
        seen = np.zeros((n, len(self.centroids)), bool)
        seen[:, self.entries] = True
        done = np.zeros((n, len(self.centroids)), bool)
        while True:
            order = np.argsort(far, 1, kind="stable")[:, :width]
            ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
            waiting = np.where(done[rows, ids], np.inf, far)
            step = np.argsort(waiting, 1, kind="stable")[:, :4]
            live = np.isfinite(np.take_along_axis(waiting, step, 1))
            if not live.any() or not self.links.size:
                return ids, np.sqrt(far)
            step = np.take_along_axis(ids, step, 1)
            done[rows, step] = True
            more = self.links[step].reshape(n, -1)
            more = np.sort(more, 1)
            fresh = ~seen[rows, more] & np.repeat(live.any(1)[:, None], more.shape[1], 1)
            fresh[:, 1:] &= more[:, 1:] != more[:, :-1]
            seen[rows, more] = True
            gaps = np.full(more.shape, np.inf)
            r, c = np.nonzero(fresh)
            gaps[r, c] = ((vectors[r] - self.centroids[more[r, c]]) ** 2).sum(1)
            ids, far = np.hstack([ids, more]), np.hstack([far, gaps])

    def lists(self, vectors: np.ndarray, width: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector row, list) pairs: the nearest lists up to ``ratio`` times the distance of
        the nearest one."""
        ids, far = self.search(vectors, max(width, 16))
        keep = np.isfinite(far[:, :width]) & (far[:, :width] <= far[:, :1] * ratio + 1e-12)
        row, place = np.nonzero(keep)
        return row, ids[row, place]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(1)[:, None] - 2 * (a @ b.T) + (b ** 2).sum(1), 0)


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def filed(rows: DataFrame, graph, width: int, ratio: float) -> DataFrame:
    """Rows (``key``, ``vector``, ``ids``) repeated for every list they belong to."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                row, place = graph.value.lists(as_matrix(batch.column("vector")), width, ratio)
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(place, pa.int32())],
                                                 [*batch.schema.names, "list"])

    return rows.mapInArrow(work, "key long, vector array<double>, ids array<bigint>, list int")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, *, id_col: str = "vec_id",
            vector_col: str = "embedding", probes: int = 64, probe_share: float = 1 / 3, probe_ratio: float = 1.6,
            copies: int = 4, copy_ratio: float = 1.1) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables have an id and a vector; a query's own id is no candidate.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact distance in double
    precision; equal distances go to the smaller id.  A query with fewer candidates has fewer
    rows.  It searches up to ``probe_share`` of all posting lists, or ``probes`` if that is more.
    Vectors that are null, empty, zero, of another length than most, or hold null or
    non-finite components take no part, nor do null ids.  Rows repeated with the same id and
    vector count once.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & usable(F.col("vector"))))

    common = clean(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same_length = F.size("vector") == common["n"]
    asked = clean(queries).where(same_length).distinct()
    # Ids of equal vectors: k and one more, as a query may be among them.  The limit is
    # applied before the exchange, however many copies there are.
    order = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    files = materialise(clean(vectors).where(same_length).distinct().withColumn("place", order)
                        .where(F.col("place") <= k + 1).groupBy("vector")
                        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
                        .select(F.col("ids")[0].alias("key"), "vector", "ids"), "vectors")
    sample = as_matrix(files.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks())
    lists = int(np.clip(files.count() // LIST_LENGTH, 1, MAX_LISTS))
    graph = spark.sparkContext.broadcast(CentroidGraph.build(sample, lists))

    members = filed(files, graph, copies, copy_ratio)
    wanted = asked.groupBy("vector").agg(F.min("id").alias("key")).select("key", "vector", F.array("key").alias("ids"))
    probing = filed(wanted, graph, max(probes, int(np.ceil(lists * probe_share))), probe_ratio)

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    # One row per list: at most MAX_LISTS.
    sizes = F.broadcast(blocks(members, "m").join(blocks(probing, "q"), "list"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.join(sizes, "list").withColumn(f"{own}_block", F.pmod(F.xxhash64("key"), own).cast("int"))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("list", "m_block", "q_block", "key", "vector", "ids"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, scores, ids = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        if left.num_rows and right.num_rows:
            q, x = as_matrix(left["vector"].combine_chunks()), as_matrix(right["vector"].combine_chunks())
            # Products of whole blocks find the candidates, with room for rounding; their
            # distances are then taken exactly.
            rough = squared(q, x)
            last = min(k, len(x) - 1)
            room = 1e-12 * q.shape[1] * ((q ** 2).sum(1) + (x ** 2).sum(1).max())
            row, ids = np.nonzero(rough <= (np.partition(rough, last, 1)[:, last] + room)[:, None])
            scores = np.sqrt(((x[ids] - q[row]) ** 2).sum(1))
            order = np.lexsort((right["key"].to_numpy()[ids], scores, row))
            row, ids, scores = row[order], ids[order], scores[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) <= k
            keys, ids, scores = left["key"].to_numpy()[row[best]], ids[best], scores[best]
        return pa.table({"key": pa.array(keys, pa.int64()), "ids": right["ids"].combine_chunks().take(pa.array(ids)),
                         "score": pa.array(scores)})

    place = ["list", "m_block", "q_block"]
    found = (dealt(probing, "q", "m").groupBy(*place).cogroup(dealt(members, "m", "q").groupBy(*place))
             .applyInArrow(compare, "key long, ids array<bigint>, score double")
             .select("key", "score", F.explode("ids").alias("vec_id")))
    rank = F.row_number().over(W.partitionBy("key").orderBy("score", "vec_id"))
    # A vector comes from at most ``copies`` lists; this limit also applies before the exchange.
    found = found.withColumn("place", rank).where(F.col("place") <= (k + 1) * copies).drop("place").distinct()
    best = found.withColumn("place", rank).where(F.col("place") <= k + 1)
    answers = (best.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("found"))
               .join(wanted.select("key", "vector"), "key"))
    own = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("id")), 1, k)
    return (asked.join(answers, "vector").select(F.col("id").alias("query_id"), F.posexplode(own).alias("rank", "f"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "f.vec_id", "f.score"))


def run_nearest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest vectors of ``embeddings`` for every vector whose id is divisible by 100."""
    vectors = read_source(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
