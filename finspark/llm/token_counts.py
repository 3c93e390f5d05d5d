"""Token counts of whole texts, by batch encoding inside Arrow functions.

Texts are split at *safe boundaries*, places that no token can span, so a text of any length is counted in small parts and the counts add up exactly.  Parts
that a task has not met before are encoded in batches of equal bytes; only their lengths are
kept, and only lengths leave the task.
"""

from __future__ import annotations

import os
import re
from collections import Counter as Tally
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm.common import read_source, spread

TOKENIZER_FILE = "word_bpe_49k.json"

#: Bytes of text that go to the tokenizer in one call.
BATCH_BYTES = 1 << 20
#: Characters of a text that are split at once.
SPAN_CHARS = 1 << 20
#: Parts whose length a task remembers before it starts afresh (about 150 bytes each).
REMEMBERED_PARTS = 400_000

#: Runs without blanks or line feeds.  The tokenizers drop white space before they look for
#: tokens, so these characters are always safe boundaries.
PARTS = re.compile(r"[^ \n]+")


def spans(text: str) -> Iterator[str]:
    """The text in spans of about ``SPAN_CHARS``, cut at blanks.  Text without blanks stays
    in one span."""
    start = 0
    while len(text) - start > SPAN_CHARS and (cut := text.find(" ", start + SPAN_CHARS)) >= 0:
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


def balanced(parts: Iterable[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Numbered spans in batches of about ``BATCH_BYTES``."""
    batch, size = [], 0
    for part in parts:
        batch.append(part)
        size += len(part[1])
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class Counter:
    """Counts tokens with the tokenizers library, remembering the length of each part."""

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lengths: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        totals = [0] * len(texts)
        for batch in balanced((i, span) for i, text in enumerate(texts) for span in spans(text or "")):
            parts = [PARTS.findall(span) for _, span in batch]
            new = Tally(part for found in parts for part in found if part not in self.lengths)
            self.learn([part for part, n in new.items() if n > 1])
            once = [" ".join([part for part in found if part not in self.lengths]) for found in parts]
            for (i, _), found, rest in zip(batch, parts, self.measure(once)):
                totals[i] += sum(filter(None, map(self.lengths.get, found))) + rest
        return totals

    def measure(self, texts: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def learn(self, parts: list[str]) -> None:
        """Remember the lengths of parts that recur; the others are measured in passing."""
        if len(self.lengths) > REMEMBERED_PARTS:
            self.lengths.clear()
        self.lengths.update(zip(parts, self.measure(parts)))


_loaded: dict[int, Counter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, *, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of every whole text, without begin, end or padding tokens.

    ``tokenizer_path`` is a JSON tokenizer file whose pre-tokenizer drops white space; it
    defaults to the word-end BPE in the folder TOKENIZER_DIR.  Special strings inside a text count as one token.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  A null text counts as empty, with no
    tokens.  Null and repeated ids are kept; other columns are left out.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = docs.sparkSession.sparkContext.broadcast((hash(text), text))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        key, text = spec.value
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = Counter(text)
        for batch in batches:
            counts = _loaded[key].count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def run_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every whole text of ``documents``; flags those over 2,048 tokens."""
    return count_tokens(spread(read_source(spark, source_dir, "documents").select("doc_id", "text")))
