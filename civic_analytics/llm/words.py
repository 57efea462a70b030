"""Word and shingle hashes of UTF-8 texts, computed with numpy inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Odd multiplier of the polynomial that combines word hashes (the 64-bit golden ratio).
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def texts(column: pa.Array) -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes, one at a time; NULL is the empty text."""
    for value in column:
        buffer = value.as_buffer()
        yield buffer.to_pybytes() if buffer is not None else b""


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; a shorter text is one shingle, no words are none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * MULTIPLIER + hashes[i : len(hashes) - size + 1 + i]
    return mixed(total)


_LETTERS_AND_DIGITS = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_AS_WORDS = bytes(b if b in _LETTERS_AND_DIGITS else 32 for b in bytes(range(256)).lower())


def plain_words(text: bytes) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a UTF-8 text, with A-Z lower-cased."""
    return text.translate(_AS_WORDS).split()
