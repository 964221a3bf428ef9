"""Helpers shared by the text operators: row bytes, word keys and id folds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SLICE = 1 << 20
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def utf8_rows(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each row of a string column; a null is empty."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def id_fold(id_column: str, folds: int) -> Column:
    """Fold of a row: crc32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that all their bits depend on all input bits."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def eight_byte_reads(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit value that starts at each byte of ``data`` but the last seven, without copying."""
    return np.ndarray((max(0, len(data) - 7),), dtype="<u8", buffer=data, strides=(1,))


def word_keys(text: bytes) -> Iterator[np.ndarray]:
    """64-bit keys of the white-space separated words of a text, in order, a bounded slice at a time.

    ``A-Z`` count as ``a-z``. Two different words share a key with
    probability 2**-64.
    """
    data = np.frombuffer(text.lower() + b" " * 9, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(WHITE_SPACE[data], prepend=True))
    reads = eight_byte_reads(data)
    for first in range(0, len(edges) - 1, 2 * WORD_SLICE):
        part = edges[first : first + 2 * WORD_SLICE]
        start, end = part[0::2][: len(part) // 2], part[1::2]
        keys = mix((end - start).astype(np.uint64))
        todo = np.arange(len(start))
        while len(todo):
            left = end[todo] - start[todo]
            value = reads[start[todo]]
            short = left < 8
            value[short] &= (np.uint64(1) << (8 * left[short]).astype(np.uint64)) - np.uint64(1)
            keys[todo] = mix(keys[todo] ^ value)
            start[todo] += 8
            todo = todo[left > 8]
        yield keys


class KeyTable:
    """Open-addressing table from 64-bit keys to row numbers, read for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct; key 0 can't be stored and is never found."""
        size = 1 << max(4, int(2 * len(keys)).bit_length())
        self.mask = np.uint64(size - 1)
        self.keys = np.zeros(size, dtype=np.uint64)
        self.rows = np.full(size, -1, dtype=np.int32)
        todo, slot = np.flatnonzero(keys), keys[np.flatnonzero(keys)] & self.mask
        while len(todo):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[todo[free]]
            placed = self.keys[slot] == keys[todo]
            self.rows[slot[placed]] = todo[placed]
            todo, slot = todo[~placed], (slot[~placed] + np.uint64(1)) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, -1 where it isn't stored."""
        rows = np.full(len(keys), -1, dtype=np.int32)
        todo, wanted, slot = np.arange(len(keys)), keys, keys & self.mask
        while len(todo):
            seen = self.keys[slot]
            found = seen == wanted
            rows[todo[found]] = self.rows[slot[found]]
            more = ~found & (seen != 0)
            todo, wanted, slot = todo[more], wanted[more], (slot[more] + np.uint64(1)) & self.mask
        return rows
