"""Encoding, decoding and token counts against the tokenizers library."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from finspark.llm import bpe, token_counts
from tests.llm.helpers import ODD, documents, prose

TEXTS = [t for _, t, *_ in ODD] + [
    "it's <|endoftext|> the  End\x1cof it <|EndOfText|>", "hahahahaha" * 40, "!!!???...", "é ΑΣ İ", "日本語 ٣٤"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


def test_encoding_and_decoding_equal_the_library(spark, library):
    rows = [(i, t, None, None) for i, t in enumerate(TEXTS)]
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(spark, rows, extra=True))).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].text == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(documents(spark, [])).count() == 0


def test_random_words_are_encoded_like_the_library(library):
    own = bpe.Tokenizer(bpe.spec_of(None))
    draw = random.Random(4)
    texts = ["".join(draw.choice("aehinorst'!é3 ") for _ in range(40)) for _ in range(3000)]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert own.encode(text).tolist() == expected.ids


def test_decoding_many_tokens_needs_little_more_memory_than_their_text():
    tokens = bpe.TokenTexts(bpe.spec_of(None))
    ids = np.random.default_rng(1).integers(0, 40_000, 1 << 20).astype(np.int32)
    tracemalloc.start()
    data, at = tokens.decode(ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * (data.nbytes + at.nbytes) + (8 << 20)
    alone = [tokens.decode(ids[i:i + 1])[0].tobytes() for i in (0, bpe.DECODED - 1, bpe.DECODED, len(ids) - 1)]
    assert alone == [data[at[i]:at[i + 1]].tobytes() for i in (0, bpe.DECODED - 1, bpe.DECODED, len(ids) - 1)]


def test_token_counts_equal_the_library(spark, library, monkeypatch):
    monkeypatch.setattr(token_counts, "SPAN_CHARS", 1000)
    rows = [(i, t, None, None) for i, t in enumerate([*TEXTS, prose(9, 3000)])]
    for r in token_counts.count_tokens(documents(spark, rows, extra=True)).collect():
        text = rows[r.doc_id][1] or ""
        n = len(library.encode(text, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 2048)
    assert list(token_counts.spans(prose(9, 3000))) != [prose(9, 3000)]
    assert "".join(token_counts.spans(prose(9, 3000))) == prose(9, 3000)
