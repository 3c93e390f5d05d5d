"""Mixing sources to target weights with proportionate-fair (Pfair) scheduling.

Every source's documents are dealt into equal blocks, and each block into two turns.  A turn gets
a window: with a target weight w, turn t (from 0) is released at slot floor(t / w) and due by slot
ceil((t + 1) / w).  The released turn with the earliest deadline goes next.

So that no task has to go through all slots, the sources are the leaves of a binary tree of about
equal halves.  At every node two sides share the slots by their exact weights.  With two sides the
schedule has a closed form: turn t of the lighter side takes the slot in which its share reaches
t + 1/2, and the heavier side takes the rest.  A turn finds its slot by arithmetic along the path
from its source to the root.  Rounding at a node halves on the way down, so while every source
still has documents, any prefix of the mix holds each source within one block of its target.

Weights are whole numbers of 2**-40 of the total, and the arithmetic on them is exact: the
deviation does not grow with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from finspark.llm.common import read_source

#: Hash ranges that the documents of one source are numbered in, so that a source holding
#: most of the corpus is numbered by many tasks.
NUMBERING_RANGES = 4096
#: The total weight is about 2**WEIGHT_BITS units.
WEIGHT_BITS = 40
#: Turns that a block is dealt in.
TURNS = 2


def target_units(counts: DataFrame, weights: dict[str, float] | None, exponent: float) -> DataFrame:
    """Units of weight of each source (``key``), at least one, from explicit relative weights
    (unlisted sources: 1.0) or from document counts raised to ``exponent``."""
    if weights is None:
        weight = F.pow(F.sum("n"), F.lit(float(exponent)))
    else:
        weight = F.first(F.coalesce(*[F.when(F.col("key.source") == k, F.lit(float(v)))
                                      for k, v in weights.items()], F.lit(1.0)))
    weighed = counts.groupBy("key").agg(weight.alias("weight"))
    share = F.col("weight") / weighed.agg(F.sum("weight")).scalar()
    return weighed.select("key", F.greatest(F.lit(1), F.round(share * 2 ** WEIGHT_BITS)).cast("long").alias("units"))


def tree_paths(units: DataFrame) -> DataFrame:
    """Each source's way to the root: ``key``, ``units``, ``total`` and ``path``, the nodes where
    its branch meets another, each with the weight of its own branch (``own``), that of both
    (``both``) and whether its own is the lighter one.

    Sources lie side by side on a line, each as long as its weight and near others of like
    weight.  Halving the line until each source's midpoint is alone gives the tree.
    """
    # Sources of like weight share a class; classes and ranges are few, however many sources there are.
    placed = units.withColumn("class", F.length(F.bin("units"))).withColumn("range", F.pmod(F.xxhash64("key"), F.lit(NUMBERING_RANGES)))
    spans = placed.groupBy("class", "range").agg(F.sum("units").alias("span"))
    line = W.orderBy("class", "range")
    spans = spans.select("class", "range", (F.sum("span").over(line) - F.col("span")).alias("start"),
                         F.sum("span").over(W.partitionBy()).alias("total"))
    before = F.sum("units").over(W.partitionBy("class", "range").orderBy("key")) - F.col("units")
    placed = (placed.withColumn("before", before).join(spans, ["class", "range"])
              .withColumn("middle", 2 * (F.col("start") + F.col("before")) + F.col("units")))
    steps = (placed.select("key", "units", "middle", F.explode(F.sequence(F.col("class") - 1, F.lit(WEIGHT_BITS + 1))).alias("level"))
             .withColumn("cell", F.expr("shiftright(middle, level + 1)"))
             .withColumn("right", F.expr("shiftright(middle, level) & 1")))
    side = [F.sum(F.when(F.col("right") == i, F.col("units"))).alias(f"side{i}") for i in (0, 1)]
    nodes = steps.groupBy("level", "cell").agg(*side).where("side0 is not null and side1 is not null")
    own, other = [F.when(F.col("right") == i, F.col("side1")).otherwise(F.col("side0")) for i in (1, 0)]
    step = F.struct("level", own.alias("own"), (F.col("side0") + F.col("side1")).alias("both"),
                    ((own < other) | ((own == other) & (F.col("right") == 0))).alias("lighter"))
    # A path has at most WEIGHT_BITS + 2 nodes.
    paths = steps.join(nodes, ["level", "cell"]).groupBy("key").agg(F.array_sort(F.collect_list(step)).alias("path"))
    return placed.select("key", "units", "total").join(paths, "key", "left")


def mix(docs: DataFrame, weights: dict[str, float] | None = None, *, exponent: float = 0.5,
        block_docs: int = 16, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Give every document its place in a mix that follows the sources' target weights.

    Returns every input row once, packed in the struct ``row``, with ``source``, ``block``
    (of ``block_docs`` documents, an even number), the ``release``, ``deadline`` and ``slot`` of
    its turn, counted in half blocks, and ``position``, a unique number by which the mix is
    ordered.  When a source has run out, the others go on in the proportions of their own
    weights, and its slots leave gaps in ``position``.  With many sources a turn may lie a
    fraction of its window outside it; the mix is still within one block of its targets.

    ``weights`` are relative; a source that is not listed weighs 1.  Without them a source's
    weight is its number of documents to the power ``exponent``.  Documents of a source are
    taken in the pseudo-random order of their ids' hashes.  A null source is a source of its
    own; rows with equal or null ids each get a position.  An empty table gives no rows.
    """
    turn_docs = max(1, block_docs // TURNS)
    # Inside a struct a null source equals another, so one exchange by ``key`` and ``range``
    # serves the numbering and the join.
    keyed = docs.select(F.struct("*").alias("row"), F.struct(F.col(source_col).alias("source")).alias("key"),
                        F.xxhash64(F.col(id_col)).alias("draw"))
    keyed = keyed.withColumn("range", F.pmod("draw", F.lit(NUMBERING_RANGES)))
    counts = keyed.groupBy("key", "range").agg(F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("key").orderBy("range")) - F.col("n")
    within = F.row_number().over(W.partitionBy("key", "range").orderBy("draw")) - 1
    ranges = (counts.select("key", "range", before.alias("before"))
              .join(tree_paths(target_units(counts, weights, exponent)), "key"))
    numbered = (keyed.withColumn("within", within).join(ranges, ["key", "range"])
                .withColumn("number", F.col("before") + F.col("within"))
                .withColumn("turn", F.floor(F.col("number") / turn_docs)))
    slot = F.expr("""aggregate(coalesce(path, array()), turn, (t, node) ->
        (cast(2 * t + 1 as decimal(19, 0)) * cast(node.both as decimal(19, 0)) - int(node.lighter)) div (2 * node.own))""")
    scaled = "cast(turn{} as decimal(19, 0)) * cast(total as decimal(19, 0))"
    return (numbered.withColumn("slot", slot)
            .select("row", "key.source", F.floor(F.col("number") / block_docs).alias("block"),
                    F.expr(f"({scaled.format('')}) div units").alias("release"),
                    F.expr(f"({scaled.format(' + 1')} + units - 1) div units").alias("deadline"), "slot",
                    (F.col("slot") * turn_docs + F.col("number") % turn_docs).alias("position")))


def in_mix_order(docs: DataFrame, **options) -> DataFrame:
    """The same documents with the same columns, sorted into the order of the mix."""
    return mix(docs, **options).orderBy("position").select("row.*")


def run_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document of ``documents`` in a mix whose sources are weighted by the
    square root of their size."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "source")
    return mix(docs).select("row.doc_id", "source", "block", "release", "deadline", "slot", "position")
