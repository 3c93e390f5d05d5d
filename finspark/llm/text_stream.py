"""Texts of an Arrow batch as one stream of bytes, for vectorised features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Blanks between texts: no feature of up to four bytes reaches the next text.
GAP = b"   "
#: Bytes that may be read past the end of the stream.
TAIL = 16


class TextStream:
    """Lower-cased texts joined by blanks.

    ``rows`` gives the text that each byte belongs to; the gaps belong to one more row, which
    callers ignore.  Long streams are read in blocks, so a very long text never needs
    per-byte arrays of its own length.
    """

    BLOCK = 1 << 19

    def __init__(self, texts: list[str | None], letters: np.ndarray) -> None:
        parts = [(t or "").encode("utf-8", "replace") for t in texts]
        self.count = len(parts)
        self.data = letters[np.frombuffer(GAP + GAP.join(parts) + GAP + b" " * TAIL, np.uint8)]
        sizes = np.full(2 * len(parts) + 1, len(GAP))
        sizes[1::2] = [len(p) for p in parts]
        self.ends = np.cumsum(sizes)
        self.owner = np.full(2 * len(parts) + 1, len(parts), np.int32)
        self.owner[1::2] = np.arange(len(parts))

    def blocks(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Start, end and the texts' rows of successive blocks."""
        for start in range(0, int(self.ends[-1]), self.BLOCK):
            end = min(start + self.BLOCK, int(self.ends[-1]))
            reach = np.clip(self.ends, start, end)
            yield start, end, np.repeat(self.owner, np.diff(reach, prepend=start))


def letter_table() -> np.ndarray:
    """Byte map that lower-cases ASCII letters, keeps bytes of other scripts and turns the
    rest into blanks."""
    table = np.full(256, 0x20, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    for c in range(0x61, 0x7B):
        table[c] = table[c - 0x20] = c
    return table
