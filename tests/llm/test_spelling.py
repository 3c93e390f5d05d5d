"""Spelling variants against a brute-force comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from finspark.llm import spelling
from finspark.llm.spelling import spelling_variants
from tests.llm.helpers import ODD, documents


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(rows):
    counts = Counter()
    for _, text, *_ in rows:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, out = {}, {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        out[w] = len(others)
    result = []
    for w, form in forms.items():
        root = w
        while forms[root]:
            root = forms[root]
        result.append((w, form, root, counts[w], out[w], counts[form] if form else None))
    return sorted(result)


def corpus(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["".join(draw.choice("abÉz") for _ in range(draw.randint(4, 9))) for _ in range(150)] + ["b" * 400, "b" * 401]
    rows = []
    for i in range(400):
        text = [draw.choice(words[:draw.choice([5, 20, len(words)])]) for _ in range(30)]
        for _ in range(6):  # made-up slips of the pen
            k = draw.randrange(len(text))
            at = draw.randrange(len(text[k]))
            text[k] = text[k][:at] + draw.choice(["", "a", "ab", "B"]) + text[k][at + draw.randint(0, 1):]
        rows.append((i, draw.choice([" ", "-", "1"]).join(text), "en", "a"))
    return rows


@pytest.mark.parametrize("block", [1 << 22, 200])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # a small block cuts buckets into many tiles
    rows = corpus(1) + ODD
    got = spelling_variants(documents(spark, rows, extra=True)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_chain_of_forms_and_ties(spark):
    counts = {"abcde": 40, "abcdx": 20, "abcyx": 10, "abzyx": 5, "kkkkk": 3, "kkkkz": 9, "kkkka": 9}
    rows = [(1, " ".join(w for w, n in counts.items() for _ in range(n)), "en", "a")]
    found = {r.word: r for r in spelling_variants(documents(spark, rows)).collect()}
    assert found["abzyx"].form == "abcyx" and found["abzyx"].root == "abcde"
    assert found["kkkkk"].form == "kkkka" and found["kkkka"].form is None and found["kkkka"].n_near == 2


def test_empty_table(spark):
    assert spelling_variants(documents(spark, [])).count() == 0
