"""Collocations against brute-force counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from finspark.llm import collocations as module
from finspark.llm.collocations import collocations
from tests.llm.helpers import ODD, documents


def brute_force(rows, least, top):
    phrases, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            phrases[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in phrases.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in candidates.items() if len(q) > len(p)):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def corpus(seed: int, texts: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["Ab", "ab", "cÉ", "cé", "d-e", "\xa0x", "g", "h", "ii", "jjj", "k\x1cl", "zü"]
    rows = []
    for i in range(texts):
        parts = []
        for _ in range(draw.randint(0, 40)):
            parts.append(draw.choice(["new york city hall", "New York", "of the", draw.choice(words), draw.choice(words[:3])]))
            parts.append(draw.choice([" ", " ", "  ", "\t", ", ", "\n", "!?", " . ", ";"]))
        rows.append((i, "".join(parts), draw.choice(["en", "en", "fr", None]), "a"))
    return rows


@pytest.mark.parametrize("least, top", [(30, 2000), (2, 25)])
def test_matches_brute_force(spark, least, top):
    rows = corpus(1, 300) + ODD
    got = collocations(documents(spark, rows, extra=True), least=least, top=top).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, least, top)


def test_small_tiles_and_a_full_filter_change_nothing(monkeypatch, spark):
    monkeypatch.setattr(module, "RANKED", 8)
    monkeypatch.setattr(module, "SIDE", 4)
    monkeypatch.setattr(module, "FILTER_BITS", 64)
    units = module.Units(spark.createDataFrame([("en", i, i) for i in range(1000)], "lang string, w1 long, f long"), 1)
    codes = module.unit_codes("en", np.arange(1000, dtype=np.uint64), 1)
    assert units.may_hold(codes).all() and sorted(set(units.ranks(codes))) == list(range(-1, 8))
    draw = np.random.default_rng(3)
    left, right = draw.integers(-1, 8, 5000), draw.integers(-1, 8, 5000)
    codes = (left * 100 + right + 1000).astype(np.uint64)
    found = Counter()
    for at, counts in module.tiled_counts(left, right, codes, np.arange(5000)):
        found.update(dict(zip(codes[at].tolist(), counts.tolist())))
    assert found == Counter(codes.tolist())


def test_counts_beyond_32_bits_divide_exactly(spark):
    row = spark.sql("select (cast(9000000000000000 as decimal(20, 0)) * 2000000) div (cast(9000000000000001 as decimal(20, 0)) + 9000000000000000L) s").first()
    assert row.s == 2_000_000 * 9000000000000000 // 18000000000000001


def test_empty_table(spark):
    assert collocations(documents(spark, [])).count() == 0
