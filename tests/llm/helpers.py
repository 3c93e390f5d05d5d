"""Small corpora for the text operators.  All texts, ids and vectors are made up for the tests."""

from __future__ import annotations

import random

#: Columns that also occur as names inside the operators.
EXTRA = "row string, slot int, kept string, score string"


def documents(spark, rows, extra: bool = False):
    """A table of (doc_id, text, lang, source), with clashing extra columns if wanted."""
    schema = "doc_id long, text string, lang string, source string"
    if extra:
        return spark.createDataFrame([(*r, "x", 1, "y", "z") for r in rows], f"{schema}, {EXTRA}")
    return spark.createDataFrame(rows, schema)


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 6))) for _ in range(words))


#: Null, empty, blank, one long word, a very long text, repeated rows and a null id.
ODD = [(1, None, None, None), (2, "", "en", "a"), (3, "  \n\t ", "en", "a"), (4, "x" * 50_000, "en", "b"),
       (5, prose(1, 30_000), "en", "b"), (6, "Tie tie", "en", "a"), (6, "Tie tie", "en", "a"),
       (None, "no id here", "en", "c"), (7, "12 34 !?", "en", "c"), (8, "ÀÉ straße Σ", "fr", None)]
