"""Collocations: phrases whose words occur together more often than apart.

Phrases are counted length by length.  A phrase of k words is a frequent phrase of k - 1 words
(its *left unit*) followed by one more word, so each pass counts pairs of two kinds of units:

* Units are ranked by frequency.  Pairs of top-ranked units fall into square tiles, which are
  direct-address tables counted with ``numpy.bincount``; all other pairs, and tiles with few
  pairs, are sorted and counted as coordinates.
* The frequent pairs become the ranked left units of the next pass.

Tasks count blocks of text on their own and Spark adds the counts up per phrase, so a pair that
a third of all texts hold costs one row a block.  What every task holds has a fixed size: the
ranks of the top units, and a bitmap of the frequent units.  On a very large corpus the bitmap
lets more rare phrases through to the sum, which then drops them; the counts stay exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finspark.llm.common import materialise, read_source, spread
from finspark.llm.words import WordNumbers, mixed

LONGEST = 4
#: Units that have a rank, and the ranks along one side of a tile.
RANKED, SIDE = 4096, 512
RANK_SLOTS = 1 << 16
FILTER_BITS = 1 << 26
BLOCK_BYTES = 4 << 20
#: Rows that a task hands to Spark at a time.
OUTPUT_ROWS = 1 << 16
UNDETERMINED = "und"

#: Bytes that end a piece become full stops, A-Z become a-z.
_LETTERS = bytes(0x2E if b in b".,;:!?\n\v\f\r" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_STOP = b"."


def word_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of many texts of one language, with a full stop wherever a piece ends."""
    waiting: defaultdict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            waiting[lang].append((text.as_py() or "").encode("utf-8", "replace").translate(_LETTERS))
            sizes[lang] += len(waiting[lang][-1])
            if sizes[lang] >= BLOCK_BYTES:
                yield lang, _STOP.join(waiting.pop(lang)).replace(_STOP, b" . ").split()
                del sizes[lang]
    for lang, texts in waiting.items():
        yield lang, _STOP.join(texts).replace(_STOP, b" . ").split()


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every word in each language: ``lang``, ``word``, ``w1`` (its digest), ``f``."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for lang, words in word_blocks(batches):
            counts = Counter(words)
            counts.pop(_STOP, None)
            del words
            found = list(counts.items())
            for part in range(0, len(found), OUTPUT_ROWS):
                some, times = zip(*found[part:part + OUTPUT_ROWS])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(some), pa.string()), pa.array(some, pa.binary()).cast(pa.string()),
                     pa.array(numbers.of(some).view(np.int64)), pa.array(times, pa.int64())], ["lang", "word", "w1", "f"])

    return (docs.mapInArrow(work, "lang string, word string, w1 long, f long")
            .groupBy("lang", "word", "w1").agg(F.sum("f").alias("f")))


def unit_codes(lang: str, words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` successive words and their language."""
    code = np.full(len(words), xxhash.xxh3_64_intdigest(lang), np.uint64)
    for k in range(size):
        code = mixed(code[:len(words) - k] + words[k:])
    return code


class Units:
    """What tasks know of the frequent phrases of one length."""

    def __init__(self, phrases: DataFrame, size: int) -> None:
        columns = [f"w{k + 1}" for k in range(size)]

        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = np.array([xxhash.xxh3_64_intdigest(lang) for lang in batch["lang"].to_pylist()], np.uint64)
                for c in columns:
                    codes = mixed(codes + batch[c].to_numpy().view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), batch["f"]], ["code", "f"])

        coded = phrases.select("lang", *columns, "f").mapInArrow(work, "code long, f long")
        coded = materialise(coded, "units")
        top = coded.orderBy(F.desc("f"), "code").limit(RANKED).select("code").toArrow()["code"].to_numpy().view(np.uint64)
        self.code, self.rank = np.zeros(RANK_SLOTS, np.uint64), np.full(RANK_SLOTS, -1, np.int64)
        slots = (top[::-1] % np.uint64(RANK_SLOTS)).astype(np.int64)  # of two units in one slot the commoner one stays
        self.code[slots], self.rank[slots] = top[::-1], np.arange(len(top))[::-1]
        bit = F.expr(f"(code & {FILTER_BITS - 1})")
        bits = (coded.groupBy(F.shiftright(bit, 6).alias("at"))
                .agg(F.expr("bit_or(shiftleft(1L, int(code & 63)))").alias("bits")).toArrow())
        self.bits = np.zeros(FILTER_BITS >> 6, np.uint64)
        self.bits[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)

    def may_hold(self, codes: np.ndarray) -> np.ndarray:
        """False for units that are surely not frequent."""
        at = (codes & np.uint64(FILTER_BITS - 1)) >> np.uint64(6)
        return (self.bits[at.astype(np.int64)] >> (codes & np.uint64(63)) & np.uint64(1)).astype(bool)

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        """Ranks of the top units, -1 for all others."""
        slots = (codes % np.uint64(RANK_SLOTS)).astype(np.int64)
        return np.where(self.code[slots] == codes, self.rank[slots], -1)


def tiled_counts(left: np.ndarray, right: np.ndarray, codes: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of one occurrence of every distinct pair, and how often it occurs.

    ``left`` and ``right`` are ranks (-1: none), ``codes`` tell pairs apart, ``at`` is where they occur.
    """
    grid, cells = RANKED // SIDE, SIDE * SIDE
    tile = np.where((left < 0) | (right < 0), grid * grid, left // SIDE * grid + right // SIDE)
    dense = np.bincount(tile, minlength=grid * grid + 1)[:-1] >= cells // 8
    for t in np.flatnonzero(dense):
        inside = np.flatnonzero(tile == t)
        cell = left[inside] % SIDE * SIDE + right[inside] % SIDE
        counts, place = np.bincount(cell, minlength=cells), np.zeros(cells, np.int64)
        place[cell] = at[inside]
        found = np.flatnonzero(counts)
        yield place[found], counts[found]
    rest = np.flatnonzero(~np.append(dense, False)[tile])
    rest = rest[np.argsort(codes[rest])]
    first = np.flatnonzero(np.diff(codes[rest], prepend=~codes[rest[:1]]))
    yield at[rest[first]], np.diff(first, append=len(rest))


def phrase_counts(docs: DataFrame, size: int, left: Broadcast[Units], right: Broadcast[Units], least: int) -> DataFrame:
    """Phrases of ``size`` words that occur at least ``least`` times: ``lang``, ``w1``..., ``f``.
    ``left`` holds the frequent phrases one word shorter, ``right`` the frequent words."""
    columns = [f"w{k + 1}" for k in range(size)]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        units, words = left.value, right.value
        for lang, block in word_blocks(batches):
            x = numbers.of(block)
            del block
            if len(x) < size:
                continue
            codes = unit_codes(lang, x, size - 1)
            likely = units.may_hold(codes)
            at = np.flatnonzero(likely[:-1] & likely[1:])
            for k in range(size):
                at = at[x[at + k] != numbers[_STOP]]
            last = x[at + size - 1]
            pairs = tiled_counts(units.ranks(codes[at]), words.ranks(unit_codes(lang, last, 1)), mixed(codes[at] + last), at)
            del codes, likely
            for places, counts in pairs:
                for part in range(0, len(places), OUTPUT_ROWS):
                    some = places[part:part + OUTPUT_ROWS]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(some), pa.string()), *[pa.array(x[some + k].view(np.int64)) for k in range(size)],
                         pa.array(counts[part:part + OUTPUT_ROWS].astype(np.int64))], ["lang", *columns, "f"])

    schema = f"lang string, {', '.join(f'{c} long' for c in columns)}, f long"
    return docs.mapInArrow(work, schema).groupBy("lang", *columns).agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def frequent_phrases(docs: DataFrame, least: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in a language
    (``lang``, ``words``, ``f``), and the number of all words of each language (``lang``, ``n``)."""
    context = docs.sparkSession.sparkContext
    counts = materialise(word_counts(docs), "words")
    words = counts.where(F.col("f") >= least)
    right = left = context.broadcast(Units(words, 1))
    levels = [words.select("lang", F.array("word").alias("words"), "f")]
    for size in range(2, longest + 1):
        found = materialise(phrase_counts(docs, size, left, right, least), "phrases")
        named = found
        for k in range(size):
            named = named.join(words.select("lang", F.col("w1").alias(f"w{k + 1}"), F.col("word").alias(f"word{k + 1}")), ["lang", f"w{k + 1}"])
        levels.append(named.select("lang", F.array(*[f"word{k + 1}" for k in range(size)]).alias("words"), "f"))
        if size < longest:
            left = context.broadcast(Units(found, size))
    totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    return materialise(reduce(DataFrame.unionByName, levels), "phrases"), totals


def collocations(docs: DataFrame, *, least: int = 30, top: int = 2000, absorbed: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` collocations of each language, best first.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and the pieces
    into words at blanks and tabs.  Candidates are phrases of two to four words that occur at
    least ``least`` times within pieces.  A candidate is cut in two at its weakest place; with
    ``a`` its count and ``l`` and ``r`` those of the parts, ``score`` is 2,000,000 a / (l + r),
    rounded down: a million if the parts occur only together.  A candidate goes if a longer one holds it in
    ``absorbed`` or more of 100 of its occurrences.  Ties are ranked by count, then by phrase
    in byte order.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``.

    A null text is empty; a null language counts as ``und``.  Repeated rows count each time.
    An empty table gives an empty result.  Other columns are ignored.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit(UNDETERMINED)).alias("lang"), F.col(text_col).alias("text"))
    phrases, totals = frequent_phrases(docs, least)
    phrases = phrases.withColumn("phrase", F.array_join("words", " "))
    candidates = phrases.where("size(words) > 1").withColumnRenamed("f", "a")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"))
    counts = phrases.select("lang", "phrase", "f")
    scored = (cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
              .withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), width ->
        transform(sequence(1, size(words) - width + 1), place -> array_join(slice(words, place, width), ' '))))""")
    longer = (candidates.where("size(words) > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {absorbed}")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # The best of each of some shares of a language, then the best of those.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(32))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collocations of every language of the whole ``documents`` table."""
    return collocations(spread(read_source(spark, source_dir, "documents").select("lang", "text")))
