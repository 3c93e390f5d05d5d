"""Joins and lookups.

All joins are equi-joins.  Dimension tables of fixed size (chart of accounts, staff,
item class file) are broadcast; for the others the planner chooses the strategy from
size estimates and adaptive execution re-plans from measured shuffle sizes, falling
back to a sort-merge join when a side is large.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finspark.config import UNCLASSIFIED
from finspark.functions.text import is_blank, strip_blanks


def join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]] | Sequence[str],
         how: str = "inner", prefix: str | None = None,
         null_safe: bool = False) -> DataFrame:
    """Join ``left`` to ``right`` on key pairs; right columns get ``prefix``.

    ``on`` lists ``(left_col, right_col)`` pairs or shared names.  Null keys match
    only with ``null_safe=True``.  Without a prefix, a key with the same name on both
    sides becomes one column that holds whichever side has a row, and any other shared
    name is an error.
    """
    pairs = [(k, k) if isinstance(k, str) else tuple(k) for k in on]
    merged = [] if prefix else [lk for lk, rk in pairs if lk == rk]
    clash = set() if prefix else set(left.columns) & set(right.columns) - set(merged)
    if clash:
        raise ValueError(f"both sides have columns {sorted(clash)}; give a prefix")
    name = {c: (prefix or "") + c for c in right.columns} | {k: "__r_" + k for k in merged}
    r = right.select(*[F.col(c).alias(name[c]) for c in right.columns])
    cond = None
    for lk, rk in pairs:
        term = left[lk].eqNullSafe(r[name[rk]]) if null_safe else (left[lk] == r[name[rk]])
        cond = term if cond is None else cond & term
    out = left.join(r, cond, how)
    return out.select(*[F.coalesce(c, name[c]).alias(c) if c in merged and name[c] in out.columns else F.col(c)
                        for c in out.columns if not c.startswith("__r_")])


def enrich(fact: DataFrame,
           dimensions: Sequence[tuple[DataFrame, Sequence[str] | Column, str]]) -> DataFrame:
    """Chain of joins from a fact to its headers and dimensions: ``(dim, on, how)``."""
    out = fact
    for dim, on, how in dimensions:
        out = out.join(dim, on, how)
    return out


@dataclass(frozen=True)
class Dimension:
    """A table that a fact, or another dimension, refers to.

    ``on`` maps the referring column to this table's key, ``columns`` names the columns to add
    (new name -> column).  Rows without a match in a ``required`` dimension are dropped.
    ``parents`` are the tables that this one refers to in turn.
    """
    table: DataFrame
    on: Mapping[str, str]
    columns: Mapping[str, str] = field(default_factory=dict)
    required: bool = False
    parents: Sequence[Dimension] = ()


def enrich_chain(fact: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Add the columns of a whole tree of dimensions to every row of ``fact``.

    Each dimension is first reduced by its own required parents, and the fact by its required
    dimensions before the others are added.  So a filter far up the tree shrinks every join
    below it, and optional tables only meet rows that stay.  Null keys match nothing; keys of
    dimensions are unique.
    """
    out = fact
    for i, dim in enumerate(sorted(dimensions, key=lambda d: not d.required)):
        side = enrich_chain(dim.table, dim.parents)
        inherited = [name for parent in dim.parents for name in added_columns(parent)]
        side = side.select(*[F.col(key).alias(f"_key{i}_{key}") for key in dim.on.values()],
                           *[F.col(column).alias(name) for name, column in dim.columns.items()], *inherited)
        matched = reduce(Column.__and__, [out[own] == side[f"_key{i}_{key}"] for own, key in dim.on.items()])
        out = out.join(side, matched, "inner" if dim.required else "left").drop(*[f"_key{i}_{key}" for key in dim.on.values()])
    return out


def added_columns(dim: Dimension) -> list[str]:
    """Names of all columns that a dimension and its parents add."""
    return [*dim.columns, *[name for parent in dim.parents for name in added_columns(parent)]]


def parent_code(code: Column | str, level: Column | str) -> Column:
    """Parent account code: the first ``2 * level`` characters; level 1 is its own parent."""
    code = F.col(code) if isinstance(code, str) else code
    level = F.col(level) if isinstance(level, str) else level
    return F.when(level == 1, code).otherwise(F.substring(code, F.lit(1), level * 2))


def with_parent_account(accounts: DataFrame) -> DataFrame:
    """Attach each account's parent code and name (same year) and ``parent-child`` label.

    A missing parent gives null name and label.  The chart of accounts is a fixed-size
    table, so the self-join broadcasts it.
    """
    base = accounts.withColumn("parent_code", parent_code("account_code", "level"))
    parents = F.broadcast(accounts.select(
        F.col("year").alias("_p_year"), F.col("account_code").alias("_p_code"),
        F.col("account_name").alias("parent_name")).dropDuplicates(["_p_year", "_p_code"]))
    out = base.join(parents, (base.year == parents._p_year)
                    & (base.parent_code == parents._p_code), "left")
    return (out.drop("_p_year", "_p_code")
            .withColumn("path_label", F.concat(F.col("parent_name"), F.lit("-"),
                                               F.col("account_name"))))


def leaf_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts that are no other account's direct parent within their year.

    Computed as a set difference (anti join), so it does not depend on row order.
    """
    parents = (accounts.filter(F.col("level") > 1)
               .select("year", parent_code("account_code", "level").alias("_parent"),
                       "account_code")
               # A row is never its own parent.
               .filter(F.col("_parent") != F.col("account_code"))
               .select("year", F.col("_parent").alias("account_code"))
               .distinct())
    return accounts.join(F.broadcast(parents), ["year", "account_code"], "left_anti")


def account_ancestry(accounts: DataFrame) -> DataFrame:
    """Every ancestor of every account up its year's code tree, with depth.

    Each ancestor is a prefix of the account's code, so one pass suffices: the even
    prefixes of each code are looked up in the chart (a fixed-size table, broadcast),
    and the chain is then walked inside each row with ``aggregate``: from the current
    code the parent is its first ``2 * level`` characters, using the level stored on
    that prefix's row; a missing parent, or one that is not strictly shorter, ends the
    chain, so a code's length bounds its number of ancestors.
    """
    nodes = accounts.select("year", "account_code", "level").dropDuplicates(
        ["year", "account_code"])
    chart = F.broadcast(nodes.select("year", F.col("account_code").alias("_prefix"),
                                     F.col("level").alias("_prefix_level")))
    lengths = F.sequence(F.lit(2), F.greatest(F.length("account_code") - 1, F.lit(2)), F.lit(2))
    cand = (nodes.select("year", "account_code", F.explode(lengths).alias("_len"))
            .withColumn("_prefix", F.substring("account_code", F.lit(1), F.col("_len")))
            .join(chart, ["year", "_prefix"]))
    prefixes = cand.groupBy("year", "account_code").agg(
        F.map_from_entries(F.collect_list(F.struct("_len", "_prefix_level"))).alias("_levels"))
    rows = nodes.join(prefixes, ["year", "account_code"], "left").withColumn(
        "_levels", F.coalesce("_levels", F.create_map().cast("map<int,int>")))

    def step(acc, _):
        nxt = acc["level"] * 2
        found = F.element_at(F.col("_levels"), nxt.cast("int"))
        ok = (acc["level"] > 1) & (nxt < acc["len"]) & F.map_contains_key(
            F.col("_levels"), nxt.cast("int"))
        return F.when(ok, F.struct(
            nxt.cast("int").alias("len"), found.alias("level"),
            F.array_append(acc["chain"], nxt.cast("int")).alias("chain"))).otherwise(acc)

    start = F.struct(F.length("account_code").alias("len"), F.col("level").alias("level"),
                     F.array().cast("array<int>").alias("chain"))
    walked = rows.withColumn("_chain", F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.length("account_code"), F.lit(1))), start, step)["chain"])
    links = walked.select("year", "account_code", F.posexplode(
        F.array_prepend("_chain", F.length("account_code"))).alias("depth", "_len"))
    return links.select("year", "account_code",
                        F.substring("account_code", F.lit(1), F.col("_len")).alias("ancestor_code"),
                        F.col("depth").cast("int").alias("depth"))


def restrict_to(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in a computed set (semi join)."""
    return df.join(keys.select(*on).distinct(), list(on), "left_semi")


def latest_lookup(lookup: DataFrame, key: str = "vendor_name", value: str = "terms_name",
                  order: str = "seq") -> DataFrame:
    """One entry per trimmed key of a hand-kept lookup: the row with the highest ``order``.

    Keys and values are trimmed of ASCII and ideographic blanks; an empty key is
    rejected, an empty value becomes null.  ``max_by`` keeps the aggregation partial
    (map-side) so a repeated key never gathers its rows in one task.
    """
    trimmed = lookup.select(strip_blanks(key).alias(key),
                            strip_blanks(value).alias("_v"), F.col(order))
    kept = trimmed.filter(F.col(key).isNotNull() & (F.col(key) != F.lit("")))
    latest = kept.groupBy(key).agg(
        F.max_by(F.struct(F.col("_v"), F.col(order)), F.col(order)).alias("_w"))
    return latest.select(
        key,
        F.when(F.col("_w._v") != F.lit(""), F.col("_w._v")).alias(value),
        F.col("_w." + order).alias(order))


def rejected_lookup_rows(lookup: DataFrame, key: str = "vendor_name") -> DataFrame:
    """Lookup rows set aside because their key is empty after trimming."""
    t = strip_blanks(key)
    return lookup.filter(t.isNull() | (t == F.lit("")))


def resolve_terms(vendors: DataFrame, terms_lookup: DataFrame) -> DataFrame:
    """Resolve each vendor's payment-terms name and where it came from.

    With a terms code: the agreement name, else the lookup entry for the trimmed vendor
    name, else blank.  Without a code: the lookup entry, else the vendor's existing
    name, else blank.
    """
    lk = terms_lookup.select(F.col("vendor_name").alias("_lk_name"),
                             F.col("terms_name").alias("_lk_terms"))
    v = vendors.withColumn("_trim_name", strip_blanks("vendor_name"))
    j = v.join(lk, v._trim_name == lk._lk_name, "left")
    has_code = ~is_blank("terms_code")
    name = (F.when(has_code & F.col("terms_name").isNotNull(), F.col("terms_name"))
            .when(F.col("_lk_terms").isNotNull(), F.col("_lk_terms"))
            .when(~has_code & F.col("terms_name").isNotNull(), F.col("terms_name"))
            .otherwise(F.lit("")))
    source = (F.when(has_code & F.col("terms_name").isNotNull(), F.lit("agreement"))
              .when(F.col("_lk_terms").isNotNull(), F.lit("lookup"))
              .when(~has_code & F.col("terms_name").isNotNull(), F.lit("existing"))
              .otherwise(F.lit("none")))
    return (j.withColumn("resolved_terms_name", name).withColumn("terms_source", source)
            .drop("_trim_name", "_lk_name", "_lk_terms"))


def item_class_lookup(classes: DataFrame, fallback: str = UNCLASSIFIED) -> DataFrame:
    """One class per item code: exactly one lookup row gives its level-2 class (level 1
    when level 2 is blank); several rows, even identical repeats, give ``fallback``."""
    grouped = classes.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("_n"), F.first("class1").alias("_c1"),
        F.first("class2").alias("_c2"))
    return grouped.select(
        "item_code",
        F.when(F.col("_n") == 1,
               F.when(~is_blank("_c2"), F.col("_c2")).otherwise(F.col("_c1")))
        .otherwise(F.lit(fallback)).alias("item_class"))


def classify_items(df: DataFrame, classes: DataFrame, item_col: str = "item_code",
                   fallback: str = UNCLASSIFIED) -> DataFrame:
    """Attach ``item_class`` from the class lookup; items absent from it get ``fallback``.

    The lookup is a fixed-size file, grouped once and broadcast.
    """
    lk = F.broadcast(item_class_lookup(classes, fallback)
                     .withColumnRenamed("item_code", "_lk_item"))
    out = df.join(lk, df[item_col] == lk._lk_item, "left").drop("_lk_item")
    return out.withColumn("item_class", F.coalesce(F.col("item_class"), F.lit(fallback)))


def densify(cells: DataFrame, rows: DataFrame, columns: DataFrame | Sequence,
            keys: Sequence[str], column_key: str, measures: Mapping[str, Column],
            only_present: bool = False) -> DataFrame:
    """Every row-axis x column-axis pair, with measures filled where nothing was booked.

    ``cells`` holds the booked values per ``keys`` and ``column_key``; ``rows`` is a
    dimension of fixed size such as the chart of accounts (with ``only_present`` only
    keys having cells are kept).  ``columns`` is a list of literal values (months) or a
    frame that may grow (people).  The short axis is put on each row of the other one, and
    the booked cells are joined to the pairs.
    """
    shown = rows.join(cells.select(*keys).distinct(), list(keys), "left_semi") if only_present else rows
    if isinstance(columns, DataFrame):
        axis = row_axis(shown)
        grid = columns.withColumn("_row", F.explode(axis)).select(
            *[F.col(f"_row.{c}").alias(c) for c in rows.columns], *columns.columns)
    else:
        grid = shown.withColumn(column_key, F.explode(F.array(*[F.lit(v) for v in columns])))
    filled = grid.join(cells.select(*keys, column_key, *measures), [*keys, column_key], "left")
    return filled.select(*grid.columns, *[F.coalesce(m, fill).alias(m) for m, fill in measures.items()])


def row_axis(rows: DataFrame) -> Column:
    """All rows of a fixed-size dimension as one array, by a scalar subquery."""
    return rows.select(F.collect_list(F.struct(*rows.columns))).scalar()
