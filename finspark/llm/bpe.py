"""Exact byte-pair encoding in linear time, and decoding, for word-end BPE vocabularies.

A word's encoding is found without replaying merges.  An Aho-Corasick automaton over the
vocabulary lists every token that occurs in the word; starting with the longest token at the
first position, the encoder steps from token to token, keeps a step only if the two
neighbours are *compatible* (merging their joined text would give exactly these two tokens),
and backtracks over positions from which no tiling exists.  A tiling whose neighbours are all
compatible is the one that merging produces.  Decoding copies each token's bytes out of one
buffer by a table of offsets.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm.common import read_source, spread

TOKENIZER_FILE = "word_bpe_49k.json"

#: Words longer than this are encoded each time instead of being remembered.
REMEMBERED_LENGTH = 64
#: Words, and pairs of tokens, that a worker remembers before it starts afresh (about 200 bytes
#: each).
REMEMBERED_WORDS = 250_000
#: Documents per output batch are bounded by this many bytes of text.
BATCH_BYTES = 4 << 20
#: Tokens whose bytes are looked up at once: the lookup needs about 24 bytes for each of theirs.
DECODED = 1 << 15

#: Last characters of words are moved up by this much, so that "e at the end of a word" is a
#: symbol of its own in the automaton.
WORD_END = 0x400


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: visible
    Latin-1 characters stand for themselves, the others for characters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class WordEncoder(dict):
    """Token ids of words, as packed int32; remembers the words it has seen."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str) -> None:
        super().__init__()
        self.symbols = {i: c for i, c in enumerate(byte_symbols())}
        self.automaton = ahocorasick.Automaton()
        ids = {}
        for token, i in vocab.items():
            ids[token] = i
            word = token.removesuffix(suffix) if len(token) > len(suffix) else token
            if word != token:
                word = word[:-1] + chr(ord(word[-1]) + WORD_END)
            self.automaton.add_word(word, (i, len(word)))
        self.automaton.make_automaton()
        self.pair_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = ids[left], ids[right], ids[left + right]
            if whole in self.parts or any(self.parts.get(x, (-1,))[0] >= rank for x in (a, b)):
                raise ValueError("merges must build every token once, from earlier tokens")
            self.pair_rank[a, b] = rank
            self.parts[whole] = (rank, a, b)
        self.compatible: dict[tuple[int, int], bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The token and its nested parts at one end, each with the rank of the merge that
        consumes it (infinity for the token itself)."""
        found, consumed = [(token, float("inf"))], float("inf")
        while token in self.parts:
            consumed, *halves = self.parts[token]
            token = halves[side]
            found.append((token, consumed))
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens leaves exactly these two: no merge
        across their border comes up while both of its parts exist.  Of equal merges the
        leftmost goes first."""
        key = (left, right)
        if (known := self.compatible.get(key)) is None:
            known = not any(
                (rank := self.pair_rank.get((x, y))) is not None and rank < x_end and rank <= y_end
                for x, x_end in self.edge(left, 1) for y, y_end in self.edge(right, 0))
            if len(self.compatible) >= REMEMBERED_WORDS:
                self.compatible.clear()
            self.compatible[key] = known
        return known

    def encode(self, word: str) -> list[int]:
        text = word.encode("utf-8").decode("latin-1").translate(self.symbols)
        text = text[:-1] + chr(ord(text[-1]) + WORD_END)
        found = list(self.automaton.iter(text))  # ends ascend, so the longest match comes last
        longest = {end - length: (token, end) for end, (token, length) in found}
        at, path, size = -1, [], len(text) - 1
        while at < size:
            token, at = longest[at]
            if path and not self.compatible.get((path[-1], token)) and not self.fits(path[-1], token):
                return self.backtrack(found, size)
            path.append(token)
        return path

    def backtrack(self, found: list[tuple[int, tuple[int, int]]], size: int) -> list[int]:
        """The compatible tiling, where the longest tokens alone do not give it.  A token
        from whose end no tiling exists is never tried there again."""
        starts: dict[int, list[tuple[int, int]]] = {}
        for end, (token, length) in found:
            starts.setdefault(end - length, []).append((token, end))
        path, options, dead = [(-1, -1)], [list(starts[-1])], set()
        while path[-1][1] < size:
            before = path[-1][0]
            while options[-1]:
                step = options[-1].pop()
                if step not in dead and (before < 0 or self.fits(before, step[0])):
                    path.append(step)
                    options.append(list(starts.get(step[1], ())))
                    break
            else:
                dead.add(path.pop())
                options.pop()
        return [token for token, _ in path[1:]]

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self.encode(word)).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed


class Tokenizer:
    """Encoder and decoder built from the JSON text of a tokenizer file."""

    WORDS = regex.compile(
        r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        model = spec["model"]
        self.words = WordEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.special = {t["content"]: np.array([t["id"]], np.int32).tobytes()
                        for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def plain(self, text: str) -> bytes:
        if not text.isascii():
            # Letters are lower-cased one by one, without the rule for a final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.words.__getitem__, self.WORDS.findall(text.lower())))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; null has none.  Special strings become their own token."""
        if not text:
            return np.empty(0, np.int32)
        if self.special_pattern is None or not self.special_pattern.search(text):
            return np.frombuffer(self.plain(text), np.int32)
        return np.frombuffer(b"".join(
            self.special.get(part) or self.plain(part)
            for part in self.special_pattern.split(text) if part), np.int32)


class TokenTexts:
    """The text of every token of a tokenizer file: all that decoding needs."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        tokens = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.buffer = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.cumsum([0, *map(len, tokens)])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the tokens, each followed by a space, and where each token starts in
        them (with the end of the last)."""
        at = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(np.diff(self.offsets)[ids], out=at[1:])
        data = np.empty(at[-1], np.uint8)
        for i in range(0, len(ids), DECODED):
            ends = at[i:i + DECODED + 1]
            shift = np.repeat(self.offsets[ids[i:i + DECODED]] - ends[:-1], np.diff(ends))
            data[ends[0]:ends[-1]] = self.buffer[np.arange(ends[0], ends[-1]) + shift]
        return data, at


def spec_of(tokenizer_dir: str | None, file: str = TOKENIZER_FILE) -> str:
    """Text of a tokenizer file; the folder defaults to the TOKENIZER_DIR variable."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


#: The worker process's tokenizer, by key, and the last stage that used it.
_loaded: dict[int, Tokenizer] = {}
_used: set[int] = set()


def _tokenizer(spec) -> Tokenizer:
    """The broadcast tokenizer, built once per worker process."""
    if spec.value["key"] not in _loaded:
        _loaded.clear()
        _loaded[spec.value["key"]] = Tokenizer(spec.value["json"])
    _used.clear()
    _used.add(TaskContext.get().stageId())
    return _loaded[spec.value["key"]]


def _let_go() -> None:
    """Free a tokenizer, with the words it remembers, that an earlier stage left behind."""
    if TaskContext.get().stageId() not in _used:
        _loaded.clear()


def _pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """A batch in slices of bounded size, so that a run of long rows is handled in parts."""
    sizes = batch.column(column).nbytes
    step = max(1, int(batch.num_rows * BATCH_BYTES / max(sizes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def encode(docs: DataFrame, tokenizer_dir: str | None = None, *, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: one row (id, ``ids`` array<int>) per input row.

    A null or empty text has an empty array.  Repeated rows and null ids are kept as they
    are, and other columns are left out.
    """
    text = spec_of(tokenizer_dir)
    spec = docs.sparkSession.sparkContext.broadcast({"key": hash(text), "json": text})

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec)
        for whole in batches:
            for batch in _pieces(whole, "text"):
                ids = [tokenizer.encode(t) for t in batch.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.concatenate(ids)))], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_dir: str | None = None, *, id_col: str = "doc_id",
           ids_col: str = "ids") -> DataFrame:
    """Text of token ids: one row (id, ``ids``, ``text``) per input row, tokens separated by
    a space and shown with their word ends.  Null ids count as an empty array."""
    tokens = encoded.sparkSession.sparkContext.broadcast(TokenTexts(spec_of(tokenizer_dir)))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _let_go()
        for whole in batches:
            for batch in _pieces(whole, "ids"):
                lists = batch.column("ids")
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
                data, at = tokens.value.decode(flat)
                at = at[ends]
                texts = [data[a:max(a, b - 1)].tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), lists, pa.array(texts, pa.binary()).cast(pa.string())],
                    ["id", "ids", "text"])

    rows = encoded.select(F.col(id_col).alias("id"),
                          F.coalesce(ids_col, F.array().cast("array<int>")).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(work, f"id {kind}, ids array<int>, text string")
            .withColumnRenamed("id", id_col))


def run_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every whole text of ``documents``: token count and digests of the
    ids (decimal, separated by spaces) and of the decoded text."""
    texts = decode(encode(spread(read_source(spark, source_dir, "documents").select("doc_id", "text"))))
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256)
                        .alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
