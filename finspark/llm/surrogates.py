"""Surrogates for personal data and secrets.

Every detected entity is replaced by another of the same type and format.  A key chooses a
permutation of all strings of that format (a Feistel network with cycle walking), so

* the same entity gets the same surrogate in every document, whatever its punctuation or case;
* two entities never get the same surrogate: a permutation has no collisions, so nothing has to
  be looked up or agreed on between tasks;
* no entity is mapped to itself: the permutation is a conjugated shift, which has no fixed point.

Digits stay digits, vowels stay vowels and consonants consonants of the same script.  Names keep
their title and the last letter of each part, which carry gender; card numbers keep a valid (or
an invalid) check digit; addresses keep their mail domain.

A name is recognised by its title.  Its parts are replaced one by one, wherever the same text
mentions them again, with or without the title, so a person keeps one surrogate.
"""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm.common import read_source, spread

KEY_CONF = "spark.finspark.surrogateKey"

#: Characters that may stand for each other.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ")
HEX = "0123456789abcdef"
_CLASS_OF = {c: letters for letters in CLASSES for c in letters}
# Other lower-case letters (accented ones, other scripts) stand for those of their code block.
_BLOCKS: dict[int, str] = {}
for _c in map(chr, range(0x80, 0x10000)):
    if _c.islower() and _c not in _CLASS_OF and len(_c.upper()) == 1 and _c.upper() != _c == _c.upper().lower():
        _BLOCKS[ord(_c) >> 7] = _BLOCKS.get(ord(_c) >> 7, "") + _c
_CLASS_OF |= {c: letters for letters in _BLOCKS.values() for c in letters}

TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora",
          "господин", "госпожа")
CAPITAL = "[" + "".join(c for c in map(chr, range(0x10000)) if c.isupper() and c.isalpha()) + "]"
#: A part of a name, as it is replaced.
PART = re.compile(rf"(?<!\w){CAPITAL}\w*")
_NAME = rf"(?:(?:von|van|der|den|de|del|della|di|da|dos|la|le|zu|ter|bin|al|el) )*{CAPITAL}(?:[\w'’-]+|\.)"
_CALLING_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Every entity but names and access keys holds one of these; most lines of a text do not.
SIGN = re.compile(r"[0-9@=:]")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ENTITY = re.compile("|".join([
    # From the start of an unbroken run, which is so read only once, or right behind another address.
    r"(?P<email>(?:(?<![\w.+-])[\w.+-]+|(?<=[A-Za-z])[\d_.+-][\w.+-]{0,63})@(?:[\w-]+\.)+[A-Za-z]{2,})",
    r"(?:(?i:token|password|passwd|secret|api[_-]?key)\s*[=:]\s*[\"']?)(?P<secret>[^\s\"',;]{6,})",
    r"\bAKIA(?P<access>[0-9A-Z]{16})\b",
    rf"(?<![\w.])(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?![\w]|\.\d)",
    r"(?<![\w+])(?P<card>\d(?:[ -]?\d){12,18})(?!\w)",
    # Unseparated or with a trunk zero, as in +49 (0)151 2345678; then national numbers (no dates).
    rf"(?<!\w)(?:\+|00){_CALLING_CODE}[ .-]?(?P<world>\(?\d(?:[ ./()-]{{0,2}}\d){{6,12}})(?!\w)",
    r"(?<![\w+])(?<!\d[.,-])(?!\d\d[./-]\d\d[./-]\d{4})(?P<national>0\d(?:[ ./-]?\d){7,10})(?!\w)",
    r"(?P<phone>(?:\(\d{2,4}\)|(?<!\w)\d{3}(?=[ .-]\d))(?:[ .-]?\d{2,4}){2,4})(?!\w)",
    r"\+\d{1,3}[ .-](?P<line>\d{2,4}(?:[ .-]?\d{2,4}){1,4})(?!\w)",
    r"\b[A-Z]{2}(?P<account>\d{2}(?:[ ]?[A-Z0-9]{4}){3,7}[A-Z0-9]{0,3})\b",
    rf"\b(?:{'|'.join(TITLES)})\.?"
    rf" (?P<name>{_NAME}(?: {_NAME}){{0,2}})",
]))


class Surrogates:
    """Replaces entities under one key.  An entity lies within one line."""

    def __init__(self, key: str) -> None:
        self.key = key.encode()[:64]

    def permute(self, kind: str, x: int, size: int, back: bool = False) -> int:
        """A keyed permutation of the numbers below ``size``, or its inverse."""
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask, width = (1 << half) - 1, half // 8 + 1
        rounds = range(7, -1, -1) if back else range(8)
        while True:
            left, right = x >> half, x & mask
            for i in rounds:
                known = left if back else right
                seed = f"{kind} {size} {i} ".encode() + known.to_bytes(width, "big")
                mixed = int.from_bytes(hashlib.shake_256(self.key + b"|" + seed).digest(width), "big") & mask
                left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
            x = left << half | right
            if x < size:
                return x

    def other(self, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        """Other values within the same ranges: the next in the order that the key gives."""
        size, x = math.prod(sizes), 0
        for value, n in zip(values, sizes):
            x = x * n + value
        x = self.permute(kind, (self.permute(kind, x, size) + 1) % size, size, back=True)
        found = []
        for n in reversed(sizes):
            x, value = divmod(x, n)
            found.append(value)
        return found[::-1]

    def spell(self, kind: str, text: str, fixed: frozenset[int] = frozenset(), letters: str | None = None) -> str:
        """Replace every letter and digit by one of its class; case, marks and ``fixed``
        positions stay."""
        low = text.lower() if len(text.lower()) == len(text) else text
        free = [(i, letters or _CLASS_OF[c]) for i, c in enumerate(low)
                if i not in fixed and c in (letters or _CLASS_OF)]
        if not free:
            return text
        new = self.other(kind, [group.index(low[i]) for i, group in free], [len(group) for _, group in free])
        out = list(text)
        for (i, group), value in zip(free, new):
            out[i] = group[value].upper() if text[i].isupper() else group[value]
        return "".join(out)

    def replace(self, kind: str, text: str) -> str:
        if kind == "email":
            user, _, host = text.partition("@")
            own, domain = host.split(".")[:-2], host.split(".")[-2:]
            mine = self.spell(kind, "@".join([user, ".".join(own)]))
            return mine + "." * bool(own) + ".".join(domain)
        if kind == "ip":
            return ".".join(map(str, self.other(kind, [int(x) for x in text.split(".")], [256] * 4)))
        if kind == "card":
            return self.card(text)
        if kind == "name":
            return PART.sub(self.part, text)
        if kind in ("secret", "access") and set(text) <= set(HEX):
            return self.spell(kind, text, letters=HEX)
        return self.spell("phone" if kind in ("line", "world", "national") else kind, text)

    def part(self, m: re.Match) -> str:
        """Surrogate of one part of a name."""
        return self.spell("name", m[0], frozenset([len(m[0]) - 1] if len(m[0]) > 1 else []))

    def card(self, text: str) -> str:
        """Another number whose check digit is off by as much as this one's."""
        at = [i for i, c in enumerate(text) if c.isdigit()]
        digits = [int(text[i]) for i in at]
        gap = (digits[-1] - check_digit(digits[:-1])) % 10
        new = self.other("card", digits[:-1], [10] * (len(digits) - 1))
        new.append((check_digit(new) + gap) % 10)
        out = list(text)
        for i, d in zip(at, new):
            out[i] = str(d)
        return "".join(out)

    def clean(self, text: str | None) -> tuple[str | None, int]:
        """The text with surrogates, and the number of entities replaced."""
        if not text:
            return text, 0
        named = any(mark in text for mark in (*TITLES, "AKIA"))
        if not named and not SIGN.search(text):
            return text, 0
        lines, n = text.split("\n"), 0
        people = self.people(text) if named else {}
        for i, line in enumerate(lines):
            if named or SIGN.search(line):
                lines[i], found = self.clean_line(line, people)
                n += found
        return ("\n".join(lines), n) if n else (text, 0)

    def people(self, text: str) -> dict[str, bool]:
        """Lower-case parts, but initials, of all names with a title, and whether the text also
        has them as ordinary words."""
        names = [m["name"] for m in ENTITY.finditer(text) if m.lastgroup == "name"]
        words = set(re.findall(r"\w+", text)) if names else set()
        return {p.lower(): p.lower() in words for name in names for p in PART.findall(name) if len(p) > 1}

    def clean_line(self, line: str, people: dict[str, bool]) -> tuple[str, int]:
        """The line with surrogates for its entities and for mentions of ``people`` between them."""
        out, at, n = [], 0, 0

        def mention(m: re.Match) -> str:
            nonlocal n
            ordinary = people.get(m[0].lower())
            # An ordinary word has its capital from the start of a sentence.
            if ordinary is None or ordinary and m.string[:m.start()].rstrip(" \"'(")[-1:] in ("", *".!?:"):
                return m[0]
            n += 1
            return self.part(m)

        for m in ENTITY.finditer(line):
            between = line[at:m.start()]
            out += [PART.sub(mention, between) if people else between, self.surrogate(m)]
            at, n = m.end(), n + 1
        out.append(PART.sub(mention, line[at:]) if people else line[at:])
        return "".join(out), n

    def surrogate(self, m: re.Match) -> str:
        """What a match becomes: its entity replaced, the text around it as it was."""
        start, end = m.start(m.lastgroup) - m.start(), m.end(m.lastgroup) - m.start()
        return m[0][:start] + self.replace(m.lastgroup, m[m.lastgroup]) + m[0][end:]


def check_digit(digits: list[int]) -> int:
    """Luhn check digit of the digits before it."""
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def with_surrogates(text: str | Column, key: str) -> Column:
    """Column expression: struct of the whole ``text`` with surrogates and the number of
    ``entities`` replaced.  Null stays null; a text without entities stays as it is."""
    @F.arrow_udf("text string, entities int")
    def clean(texts: pa.Array) -> pa.Array:
        surrogates = Surrogates(key)
        found = [surrogates.clean(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()),
                                           pa.array([n for _, n in found], pa.int32())], ["text", "entities"])

    return clean(F.col(text) if isinstance(text, str) else text)


def run_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced.  The key is taken from
    the session setting ``spark.finspark.surrogateKey``; without it a public default is used,
    which keeps surrogates consistent but lets anyone undo them."""
    key = spark.conf.get(KEY_CONF, "finspark")
    docs = spread(read_source(spark, source_dir, "documents").select("doc_id", "text"))
    cleaned = docs.select("doc_id", with_surrogates("text", key).alias("new"))
    return cleaned.select("doc_id", "new.text", "new.entities")
