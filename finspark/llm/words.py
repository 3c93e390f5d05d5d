"""Words of many texts as one array of numbers, for vectorised work on word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

#: Words of one block.  A text of more words is a block of its own.
BLOCK_WORDS = 1 << 19


class WordNumbers(dict):
    """The 64-bit digest of every word asked for; forgets all when it has grown large."""

    LIMIT = 1 << 18

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """Words of a text: what stands between blanks, tabs and line ends."""
    return (text or "").encode("utf-8", "replace").split()


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Slices of bounded size with the words of their column ``text``."""
    for batch in batches:
        start, size, found = 0, 0, []
        for i, text in enumerate(batch["text"]):
            found.append(split_words(text.as_py()))
            size += len(found[-1])
            if size >= BLOCK_WORDS or i + 1 == batch.num_rows:
                yield batch.slice(start, len(found)), found
                start, size, found = i + 1, 0, []


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)
