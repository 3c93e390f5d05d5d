"""Near duplicates by improved consistent weighted sampling of TF-IDF shingles.

A text is a weighted set of five-word shingles.  A shingle weighs more the oftener the text
repeats it and the rarer its words are in the corpus; word weights stay within a factor of
two, so a large family of copies does not make its own shingles worthless.  Consistent
weighted sampling (Ioffe, 2010) draws shingles such that two texts draw the same one with a
probability equal to their weighted Jaccard similarity.  Draws are banded; texts that share a
band are candidates, and every link is verified on the full weighted sets.

Copies (the same words in the same order) are one node from the start.  The nodes of a band's
bucket meet in one task, which compares them and keeps only links that join two classes, so a
family of n texts leaves n - 1 links and never a row per pair.  Bands that hold the same nodes
are compared once.  Links are then closed to classes by alternating star contractions.

A bucket too large for a task is dealt to several *shares*.  Each share is linked on its own
first.  Then the texts outside the bucket's largest class visit the other shares, so that every
two candidates are compared or already in one class.

Before two texts' full sets are compared, their draws are, by a *sketch* of two bits a draw.
Texts at the threshold differ in about 10 of 64 draws' bits, and fewer than one such pair in a
thousand in more than 20; most texts that merely share a passage differ in more.

Full sets are made where the texts are read, and only for texts in a bucket, which a bitmap of
fixed size picks out.  So texts themselves are never shuffled, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm.common import bitmap, materialise, may_hold, read_source, spread

SHINGLE = 5
BANDS, ROWS = 16, 4
#: Shingles that one share of a bucket holds, and the fewest that a text counts for.
SHARE_SHINGLES, LEAST_SHINGLES = 1 << 20, 128
#: Draws in which the sketches of two similar texts differ at most.
SKETCH_DIFFERS = 20
#: Hashed slots of the word frequency table.
WORD_SLOTS = 1 << 20
#: Bits that tell which texts are in a bucket.
WANTED_BITS = 1 << 26
BATCH_BYTES = 1 << 19

_MIX = np.uint64(0x9E3779B97F4A7C15)
_EXPONENTIAL = -np.log((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _MIX
    return x ^ x >> np.uint64(29)


def normal_words(text: str | None) -> bytes:
    """Lower-case (A-Z) words separated by single blanks."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, one text after the other, and the number of words of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    begins = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends - begins
    place = np.arange(len(data)) - np.repeat(begins, sizes + 1)
    power = np.cumprod(np.full(int(sizes.max()) + 1, 0xD6E8FEB86659FD93, np.uint64))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[place], out=total[1:])
    hashes = mixed(total[ends] - total[begins])
    counts = np.array([t.count(b" ") + 1 for t in texts])  # an empty text leaves one empty word
    return hashes, counts


def slots_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def weighted_shingles(texts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hashes in ascending order, weights, and the position at
    which each text starts.  A text of fewer than five words is one shingle."""
    words, counts = word_hashes(texts)
    worth = np.concatenate([[0.0], np.cumsum(weights[slots_of(words)].astype(np.float64))])
    first = np.cumsum(counts) - counts
    number = np.maximum(counts - SHINGLE + 1, 1)
    text = np.repeat(np.arange(len(texts)), number)
    at = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number) + first[text]
    width = np.minimum(counts, SHINGLE)[text]
    code = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        inside = k < width
        code = np.where(inside, mixed(code + words[np.where(inside, at + k, 0)]), code)
    value = (worth[at + width] - worth[at]) / width
    order = np.lexsort((code, text))
    text, code, value = text[order], code[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    times = np.diff(start, append=len(text))
    starts = np.searchsorted(text[start], np.arange(len(texts)))
    return code[start], (value[start] * (1 + np.log(times))).astype(np.float32), starts


def draws(codes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Consistent weighted samples (texts x draws): the sampled value stands for the shingle
    and its weight level, so equal values mean equal samples."""
    log_weight = np.log(weights)
    found = np.empty((len(starts), BANDS * ROWS), np.uint32)
    for j in range(BANDS * ROWS):
        bits = (codes ^ np.uint64((j + 1) * 0xA24BAED4963EE407 % 2 ** 64)) * _MIX
        bits ^= bits >> np.uint64(32)
        part = (bits * np.uint64(0xD6E8FEB86659FD93)).view(np.uint16).reshape(-1, 4)
        r = _EXPONENTIAL[part[:, 0]] + _EXPONENTIAL[part[:, 1]]
        c = _EXPONENTIAL[part[:, 2]] + _EXPONENTIAL[part[:, 3]]
        shift = (bits & np.uint64(0xFFFF)).astype(np.float32) / np.float32(1 << 16)
        level = np.floor(log_weight / r + shift)
        found[:, j] = np.minimum.reduceat(np.log(c) - r * (level - shift + 1), starts).view(np.uint32)
    return found


def word_weights(docs: DataFrame) -> np.ndarray:
    """Weight of every word slot, between 1/2 (in all texts) and 1 (in one), from the number
    of texts that hold it.  The table has a fixed size; tasks add it up part by part."""
    parts = 16

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_SLOTS, np.int64)
        n = 0
        for texts in text_batches(batches):
            words, counts = word_hashes(texts[1])
            owner = np.repeat(np.arange(len(counts)), counts)
            total += np.bincount(np.unique(owner * WORD_SLOTS + slots_of(words)) % WORD_SLOTS, minlength=WORD_SLOTS)
            n += len(counts)
        for i, part in enumerate(total.reshape(parts, -1)):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part.tobytes()]), pa.array([n])], ["part", "sums", "texts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list] = {}
        for batch in batches:
            for part, sums, n in zip(*(batch[c].to_pylist() for c in ("part", "sums", "texts"))):
                before, texts = total.get(part, (0, 0))
                total[part] = before + np.frombuffer(sums, np.int64), texts + n
        for part, (sums, n) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([sums.tobytes()]), pa.array([n])], ["part", "sums", "texts"])

    schema = "part int, sums binary, texts long"
    table, n = np.ones((parts, WORD_SLOTS // parts)), 1
    for row in docs.select("id", "text").mapInArrow(count, schema).repartition(parts, "part").mapInArrow(add, schema).collect():
        table[row["part"]], n = np.frombuffer(row["sums"], np.int64), row["texts"]
    return (1 - 0.5 * np.log(np.maximum(table.ravel(), 1)) / np.log(max(n, 2))).clip(0.5, 1).astype(np.float32)


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of bounded size with their normalised texts."""
    for batch in batches:
        # A worker serves one stage after the other: hand back what Arrow still holds of the last batch.
        pa.default_memory_pool().release_unused()
        start, size, texts = 0, 0, []
        for i, text in enumerate(batch["text"]):
            texts.append(normal_words(text.as_py()))
            size += len(texts[-1])
            if size >= BATCH_BYTES or i + 1 == batch.num_rows:
                yield batch.slice(start, len(texts)), texts
                start, size, texts = i + 1, 0, []


def signatures(docs: DataFrame, weights) -> DataFrame:
    """Per text: ``id``, ``copy`` (digest of its words), ``bands`` (one key per band), the sketch
    ``low``, ``high`` (two bits of every draw) and its number of shingles, ``size``."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            codes, worth, starts = weighted_shingles(texts, weights.value)
            drawn = draws(codes, worth, starts).astype(np.uint64)
            keys = np.empty((len(texts), BANDS), np.uint64)
            for band in range(BANDS):
                key = np.full(len(texts), band + 1, np.uint64)
                for row in range(ROWS):
                    key = mixed(key + drawn[:, band * ROWS + row])
                keys[:, band] = key
            sketch = [np.packbits((mixed(drawn) >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64).ravel()
                      for bit in (40, 41)]
            copies = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(copies), pa.ListArray.from_arrays(
                    pa.array(np.arange(0, len(texts) * BANDS + 1, BANDS, np.int32)), pa.array(keys.ravel().view(np.int64))),
                 *map(pa.array, sketch), pa.array(np.diff(starts, append=len(codes)))],
                ["id", "copy", "bands", "low", "high", "size"])

    return docs.select("id", "text").mapInArrow(work, "id long, copy binary, bands array<long>, low long, high long, size long")


def shingle_sets(docs: DataFrame, weights, wanted: Broadcast[np.ndarray]) -> DataFrame:
    """Per text: ``id`` and ``shingles``, ascending 32-bit hashes followed by their weights.  Most
    texts whose id is not in the bitmap ``wanted`` are left out."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (b.filter(pa.array(may_hold(wanted.value, b["code"].to_numpy().view(np.uint64)))) for b in batches)
        for batch, texts in text_batches(some):
            codes, worth, starts = weighted_shingles(texts, weights.value)
            codes = (codes >> np.uint64(32)).astype(np.uint32)
            worth = worth.astype(np.float16)
            packed = [codes[a:b].tobytes() + worth[a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(codes)))]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(packed, pa.binary())], ["id", "shingles"])

    return (docs.where("id is not null").select("id", "text", F.xxhash64("id").alias("code"))
            .mapInArrow(work, "id long, shingles binary"))


class Members:
    """Texts of one bucket: their nodes, classes and sketches, and their sets as one array."""

    def __init__(self, parts: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(parts)
        self.node, self.root = table["node"].to_numpy(), table["class"].to_numpy().copy()
        self.low, self.high = (table[c].to_numpy().view(np.uint64) for c in ("low", "high"))
        self.packed = table["shingles"]

    @cached_property
    def sets(self) -> tuple[np.ndarray, ...]:
        """Shingles by number, their weights, and each text's start, size and sum of weights."""
        packed = self.packed.to_pylist()
        sizes = np.array([len(p) // 6 for p in packed])
        codes = np.concatenate([np.frombuffer(p, np.uint32, n) for p, n in zip(packed, sizes)])
        worth = np.concatenate([np.frombuffer(p, np.float16, n, 4 * n) for p, n in zip(packed, sizes)]).astype(np.float32)
        starts = np.cumsum(sizes) - sizes
        return np.unique(codes, return_inverse=True)[1], worth, starts, sizes, np.add.reduceat(worth, starts, dtype=np.float64)

    @cached_property
    def table(self) -> np.ndarray:
        return np.zeros(int(self.sets[0].max()) + 1, np.float32)

    def similarity(self, i: int, others: np.ndarray) -> np.ndarray:
        """Weighted Jaccard similarity of a text to some others: the sum of the smaller weights
        over the sum of the larger ones."""
        codes, worth, starts, sizes, total = self.sets
        own = slice(starts[i], starts[i] + sizes[i])
        self.table[codes[own]] = worth[own]
        first = np.cumsum(sizes[others]) - sizes[others]
        at = np.repeat(starts[others] - first, sizes[others])
        at += np.arange(len(at))
        shared = np.add.reduceat(np.minimum(self.table[codes[at]], worth[at]), first, dtype=np.float64)
        self.table[codes[own]] = 0
        return shared / (total[i] + total[others] - shared)

    def links(self, hosts: int | None, threshold: float) -> Iterator[tuple[int, int]]:
        """Links that join two classes: of all texts with each other, or of those after the
        first ``hosts`` with these."""
        for i in range(hosts or 1, len(self.node)):
            end = hosts or i
            differs = np.bitwise_count((self.low[:end] ^ self.low[i]) | (self.high[:end] ^ self.high[i]))
            likely = np.flatnonzero((differs <= SKETCH_DIFFERS) & (self.root[:end] != self.root[i]))
            likely = likely[np.argsort(differs[likely], kind="stable")]
            # One link to the likeliest text often joins it to most others.
            for some in (likely[:1], likely[1:]):
                some = some[self.root[some] != self.root[i]]
                if len(some):
                    for j in some[self.similarity(i, some) >= threshold]:
                        if self.root[j] != self.root[i]:
                            yield self.node[i], self.node[j]
                            self.root[self.root == self.root[j]] = self.root[i]


def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, list[pa.RecordBatch]]]:
    """The texts at home in each share of a bucket, and after them its visitors, some at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        place = np.stack([batch[c].cast(pa.int64()).to_numpy() for c in ("key", "share", "visits")])
        begins = np.flatnonzero(np.append(True, (place[:, 1:] != place[:, :-1]).any(0))).tolist()
        for begin, end in zip(begins, [*begins[1:], batch.num_rows]):
            now = tuple(place[:, begin].tolist())
            if held and now != last:
                yield False, held
                held = []
            last = now
            if now[2]:
                yield True, [batch.slice(begin, end - begin)]
            else:
                held.append(batch.slice(begin, end - begin))
    if held:
        yield False, held


def similar(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (``node``, ``hub``) between classes whose similarity reaches the threshold.  Members
    (``key``, ``share``, ``visits``, ``node``, ``class``, ``low``, ``high``) are compared with the
    others at home in their share, or, where the share has visitors, these with all at home."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home: list[pa.RecordBatch] = []
        for visits, some in runs(batches):
            if visits:
                found = Members(home + some).links(sum(b.num_rows for b in home), threshold)
            else:
                home = some
                found = Members(some).links(None, threshold)
            if found := list(found):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["node", "hub"])

    return (members.join(sets.withColumnRenamed("id", "node"), "node")
            .select("key", "share", "visits", "node", "class", "low", "high", "shingles")
            .repartition("key", "share").sortWithinPartitions("key", "share", "visits").mapInArrow(work, "node long, hub long"))


def components(links: DataFrame) -> DataFrame:
    """Smallest node of each connected class: ``node``, ``root`` for every node but roots.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are tied to the smallest node next to it.  Minima are pre-aggregated and
    joined back, so no neighbour list is gathered."""
    edges = materialise(links.select(F.greatest("node", "hub").alias("u"), F.least("node", "hub").alias("v")).distinct(), "edges")
    state = None
    while True:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = around.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        tied = edges.join(least, "u")
        edges = materialise(tied.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def visiting(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the buckets that have several shares and still several classes.  Those outside
    the largest class also visit the shares that are not their own."""
    members = members.where("shares > 1").drop("class").join(roots, "node", "left").withColumn("class", F.coalesce("root", "node"))
    largest = (members.groupBy("key", "class").count().groupBy("key")
               .agg(F.max_by("class", F.struct("count", "class")).alias("largest"), F.count("*").alias("classes")).where("classes > 1"))
    members = members.join(largest, "key")
    guests = (members.where("class != largest").withColumn("other", F.explode(F.expr("sequence(0L, shares - 1)")))
              .where("other != share").withColumn("share", F.col("other")).withColumn("visits", F.lit(True)))
    columns = ["key", "share", "visits", "node", "class", "low", "high"]
    return members.select(columns).unionByName(guests.select(columns))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Classes of near-duplicate texts: one row (id, ``class_id``, ``kept``) per input row.

    ``class_id`` is the smallest id of the class and the document that stays; a text like no
    other is its own class.  Texts with the same words are always in one class, among them
    all that are null or blank.  A row with a null id belongs to the class of its text's copies
    if there are any, else its ``class_id`` is null, and it stays.  Rows repeated with the same
    id share one decision.  Ids are whole numbers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    weights = docs.sparkSession.sparkContext.broadcast(word_weights(rows))
    signed = materialise(signatures(rows, weights), "signatures")
    nodes = materialise(signed.groupBy("copy").agg(F.min("id").alias("node"), F.min_by(F.struct("bands", "low", "high", "size"), "id").alias("drawn"))
                        .select("copy", "node", "drawn.*"), "nodes")
    members = nodes.where("node is not null").select("node", "low", "high", "size", F.explode("bands").alias("key"))
    buckets = members.groupBy("key").agg(
        F.count("*").alias("n"), F.sum(F.hash("node", "low", "high")).alias("sum"), F.bit_xor(F.xxhash64("node", "low", "high")).alias("xor"),
        F.ceil(F.sum(F.greatest("size", F.lit(LEAST_SHINGLES))) / SHARE_SHINGLES).alias("shares")).where("n > 1")
    # Of bands with the same members one is enough.
    buckets = buckets.groupBy("n", "sum", "xor").agg(F.min_by(F.struct("key", "shares"), "key").alias("b")).select("b.*")
    members = materialise(members.join(buckets, "key").select(
        "key", "shares", F.expr("pmod(xxhash64(node), shares)").alias("share"), F.lit(False).alias("visits"),
        "node", F.col("node").alias("class"), "low", "high"), "members")
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(members.select(F.xxhash64("node").alias("code")), WANTED_BITS))
    sets = materialise(shingle_sets(rows, weights, wanted), "shingles").dropDuplicates(["id"])

    links = materialise(similar(members, sets, threshold), "links")
    roots = components(links)
    if not members.where("shares > 1").isEmpty():
        roots = components(links.unionByName(similar(visiting(members, roots), sets, threshold)))
    classes = nodes.join(roots, "node", "left").select("copy", F.coalesce("root", "node").alias("class_id"))
    return (signed.select("id", "copy").join(classes, "copy")
            .select(F.col("id").alias(id_col), "class_id", F.col("id").eqNullSafe(F.col("class_id")).alias("kept")))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table, at a similarity of 0.8."""
    return near_duplicates(spread(read_source(spark, source_dir, "documents").select("doc_id", "text")))
