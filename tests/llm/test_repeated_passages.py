"""Repeated passages against a brute-force search of all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from finspark.llm.repeated_passages import lowest, without_repeats
from tests.llm.helpers import ODD, documents, prose


def brute_force(rows, size):
    """Kept text and removed words of every row, from a table of all windows."""
    texts = [(i, (text or "").encode().split()) for i, text, *_ in rows]
    first = {}
    for i, words in texts:
        for s in range(len(words) - size + 1):
            window = tuple(words[s:s + size])
            if i is not None:
                first[window] = min(i, first.get(window, i))
    out = []
    for i, words in texts:
        gone = set()
        for s in range(len(words) - size + 1):
            if i is not None and first[tuple(words[s:s + size])] < i:
                gone.update(range(s, s + size))
        out.append((i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    return sorted(out, key=repr)


def found(spark, rows, size, extra=False):
    got = without_repeats(documents(spark, rows, extra=extra), size).collect()
    assert all(sum(x["words"] for x in r.removed) == r.n_removed for r in got)
    return sorted([(r.doc_id, r.kept_text, r.n_words, r.n_removed) for r in got], key=repr)


@pytest.mark.parametrize("size", [1, 3, 10, 50])
def test_matches_brute_force(spark, size):
    draw = random.Random(size)
    passages = [prose(k, draw.randint(size, 3 * size + 60)) for k in range(6)]
    rows = []
    for i in range(80):
        parts = [prose(1000 + i * 10 + k, draw.randint(0, 80)) for k in range(3)]
        parts.insert(draw.randint(0, 3), draw.choice(passages))
        if i % 5 == 0:  # a passage cut short or changed in one word
            words = draw.choice(passages).split()
            words[draw.randrange(len(words))] = "new"
            parts.append(" ".join(words[draw.randint(0, 5):]))
        rows.append((draw.randrange(10 ** 6), "\n".join(parts), "en", "a"))
    assert found(spark, rows, size) == brute_force(rows, size)


def test_odd_rows_copies_and_repeated_ids(spark):
    long = prose(9, 400)
    rows = ODD + [(i, long, "en", "a") for i in range(30, 60)]
    rows += [(30, prose(10, 90) + " " + long, "en", "a"), (None, long, "en", "a"), (70, "same " * 3000, "en", "a"),
             (71, "same " * 200 + long.upper(), "en", "a"), (72, " ".join(["wide"] * 99), "en", "a")]
    assert found(spark, rows, 50, extra=True) == brute_force(rows, 50)


def test_empty_table(spark):
    assert without_repeats(documents(spark, [])).count() == 0


def test_lowest_of_successive_values():
    values = np.random.default_rng(1).integers(0, 99, 200)
    for width in (1, 2, 7, 41):
        assert lowest(values, width).tolist() == [values[i:i + width].min() for i in range(201 - width)]
