"""Spelling variants: words that differ by one letter from a much more frequent word.

Two words are *near* if one inserted, deleted or replaced letter turns one into the other.
Their common prefix and common suffix then cover the longer word but for one letter.  Words are
compared in dense blocks: padded matrices of code points, read from the left for prefixes and
from the right for suffixes.

To meet, words need not be compared with the whole vocabulary.  A word is cut in three parts;
if the changed letter lies in one of them, the other two are the same in both words.  So each
word joins one bucket for each part, under the letters of the other two.  A bucket too
large for one block is cut into tiles, and every pair of tiles is a task row of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finspark.llm.common import materialise

#: Runs of Latin letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it hands them on, and rows handed on at a time.
COUNTED, OUTPUT_ROWS = 1 << 18, 1 << 16
#: Code points of the word pairs that are compared at once.
BLOCK = 1 << 22

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
BUCKET = ["size", "part", "head", "tail"]


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` (A-Z lower-cased) in the column ``text``."""
    def rows(counts: Counter[str]) -> Iterator[pa.RecordBatch]:
        found = list(counts.items())
        for part in range(0, len(found), OUTPUT_ROWS):
            words, times = zip(*found[part:part + OUTPUT_ROWS])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(times, pa.int64())], ["word", "n"])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                lower = (text.as_py() or "").encode("utf-8", "replace").translate(_LOWER).decode("utf-8")
                counts.update(WORD.findall(lower))
                if len(counts) >= COUNTED:
                    yield from rows(counts)
                    counts.clear()
        yield from rows(counts)

    return docs.select("text").mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def buckets(words: DataFrame) -> DataFrame:
    """Words that may be near, in rows of bounded size: ``size`` of the longer word, the ``part``
    that may differ, and ``words`` with their counts and tiles."""
    keyed = (words.withColumn("length", F.char_length("word"))
             .select("word", "n", "length", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("role"))
             .withColumn("size", F.expr("int(length + role div 3)")).withColumn("part", F.expr("role % 3"))
             .withColumn("short", F.expr("int(size - length)"))
             .withColumn("head", F.expr("substring(word, 1, int(size * part div 3))"))
             .withColumn("tail", F.expr("substring(word, int(size * (part + 1) div 3) + 1 - short)"))
             .select("word", "n", *BUCKET, "short"))
    tile_words = F.greatest(F.lit(1), F.sqrt(F.lit(BLOCK) / F.col("size")))
    sizes = (keyed.groupBy(*BUCKET).agg(F.count("*").alias("words"), F.min("short").alias("short"))
             .where("words > 1 and short = 0").select(*BUCKET, F.ceil(F.col("words") / tile_words).cast("int").alias("tiles")))
    tiled = keyed.join(sizes, BUCKET).withColumn("tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
    paired = tiled.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    return (paired.groupBy(*BUCKET, F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
            .agg(F.collect_list(F.struct("word", "n", "tile")).alias("words")).where("size(words) > 1")
            .select("size", "part", "words"))


def padded(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words, one row each: aligned to the left, and mirrored."""
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    inside = np.arange(width) < lengths[:, None]
    left, right = np.zeros(inside.shape, np.uint32), np.zeros(inside.shape, np.uint32)
    left[inside] = codes
    right[inside[::-1]] = codes[::-1]
    return left, right[::-1]


def near_pairs(groups: list[tuple[int, int, list[dict]]]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in all words of the groups, one after the other) of near words.

    A pair counts only in the group of the part that holds its first difference, so it is found once."""
    words = [w for _, _, members in groups for w in members]
    counts = np.array([len(members) for _, _, members in groups])
    size, part = np.repeat([g[0] for g in groups], counts), np.repeat([g[1] for g in groups], counts)
    later = np.repeat(np.cumsum(counts), counts) - np.arange(len(words)) - 1
    a = np.repeat(np.arange(len(words)), later)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)
    length, tile = np.array([len(w["word"]) for w in words]), np.array([w["tile"] for w in words])
    tiles = np.repeat([len({w["tile"] for w in members}) for _, _, members in groups], counts)
    wanted = (np.maximum(length[a], length[b]) == size[a]) & ((tiles[a] == 1) | (tile[a] != tile[b]))
    a, b = a[wanted], b[wanted]
    left, right = padded([w["word"] for w in words], int(size.max()) + 1)
    prefix, suffix = ((m[a] != m[b]).argmax(axis=1) for m in (left, right))
    size, part = size[a], part[a]
    near = (prefix + suffix >= size - 1) & (prefix >= size * part // 3) & (prefix < size * (part + 1) // 3)
    return a[near], b[near]


def links(words: DataFrame) -> DataFrame:
    """Every two near words, once: ``a``, ``a_n``, ``b``, ``b_n``."""
    def found(groups: list[tuple[int, int, list[dict]]]) -> pa.RecordBatch:
        words = [w for _, _, members in groups for w in members]
        text, n = pa.array([w["word"] for w in words], pa.string()), pa.array([w["n"] for w in words], pa.int64())
        a, b = map(pa.array, near_pairs(groups))
        return pa.RecordBatch.from_arrays([text.take(a), n.take(a), text.take(b), n.take(b)], ["a", "a_n", "b", "b_n"])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, pairs, width = [], 0, 0
        for batch in batches:
            for size, part, members in zip(batch["size"].to_pylist(), batch["part"].to_pylist(), batch["words"]):
                members = members.as_py()
                more = len(members) ** 2
                if groups and (pairs + more) * max(width, size) > BLOCK:
                    yield found(groups)
                    groups, pairs, width = [], 0, 0
                groups.append((size, part, members))
                pairs, width = pairs + more, max(width, size)
        if groups:
            yield found(groups)

    return buckets(words).mapInArrow(work, "a string, a_n long, b string, b_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` over its ``form``, that one's form and so on
    (``root``).  Every step at least doubles the count, so chains are short; each round doubles
    the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialise(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                         F.isnotnull("next").alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")


def spelling_variants(docs: DataFrame, *, min_letters: int = 5, min_count: int = 3, ratio: int = 2,
                      text_col: str = "text") -> DataFrame:
    """Every word of a corpus with the word that it is probably a variant of.

    Words are runs of Latin letters, A-Z lower-cased, of ``min_letters`` or more that occur
    ``min_count`` times or more.  Returns ``word``, ``form`` (its most frequent near word if that
    occurs ``ratio`` times as often or more, else null; ties go to the first in code-point order), ``root`` (the last
    word reached from form to form, or the word itself), ``n``, ``n_near`` (number of near
    words) and ``form_n``.

    A null text has no words, and repeated rows count each time.  An empty table gives an
    empty result.  Other columns are ignored.
    """
    counts = word_counts(docs.select(F.col(text_col).alias("text")))
    words = materialise(counts.where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    pairs = materialise(links(words), "links")
    both = pairs.unionByName(pairs.toDF("b", "b_n", "a", "a_n"))
    best = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("b_n"), "b")).alias("best"))
    best = best.select("word", "n_near", F.col("best.b").alias("form"), (-F.col("best.col1")).alias("form_n"))
    found = words.join(best, "word", "left")
    good = F.col("form_n") >= F.col("n") * ratio
    found = materialise(found.select("word", F.when(good, F.col("form")).alias("form"), "n",
                                     F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(good, F.col("form_n")).alias("form_n")), "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
