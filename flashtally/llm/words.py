"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than ``\\x20`` and ``\\x09-\\x0D``; ``A-Z`` are
lower-cased, other characters stay. All functions take texts as ``bytes``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Words beyond this length are hashed one by one.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(SPACES)] = False
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> _C)) * _B
    h = (h ^ (h >> _C)) * _B
    return h ^ (h >> _C)


def slices(texts: Sequence[bytes], size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``size`` bytes together."""
    first = held = 0
    for k, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield first, k + 1
            first, held = k + 1, 0
    if first < len(texts):
        yield first, len(texts)


class Words:
    """The words of some texts, in order.

    ``bounds[k]:bounds[k + 1]`` are the words of text ``k``; ``starts`` and
    ``ends`` are positions in ``data``, the lower-cased texts joined.
    """

    def __init__(self, texts: Sequence[bytes]):
        raw = b"\n" + b"\n".join(texts) + b"\n" * 9
        self.data = _LOWER[np.frombuffer(raw, dtype=np.uint8)]
        inside = _IN_WORD[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        self.firsts = 1 + np.concatenate([[0], np.cumsum(sizes)])
        self.bounds = np.searchsorted(self.starts, self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    def trim(self) -> None:
        """Take ASCII punctuation off both ends of every word that has anything else."""
        plain = np.flatnonzero(~_PUNCTUATION[self.data])
        first, last = np.searchsorted(plain, self.starts), np.searchsorted(plain, self.ends) - 1
        # Of a word that is all punctuation its last character stays.
        self.starts = np.minimum(plain[first], self.ends - 1)
        self.ends = np.maximum(plain[last] + 1, self.starts + 1)

    def beginnings(self, size: int) -> np.ndarray:
        """The first ``size`` bytes (8 at most) of every word as a number; 0 for shorter words."""
        eights = np.ndarray(len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,))
        return np.where(self.ends - self.starts >= size, eights[self.starts] & _KEEP[size], np.uint64(0))

    def word(self, k: int) -> bytes:
        return self.data[self.starts[k]:self.ends[k]].tobytes()

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, the same in every process."""
        eights = np.ndarray(len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,))
        sizes = self.ends - self.starts
        h = sizes.astype(np.uint64) * _A
        rows, at = np.flatnonzero(sizes <= LONG_WORD), 0
        while len(rows):
            left = sizes[rows] - at
            h[rows] = mixed(h[rows] ^ (eights[self.starts[rows] + at] & _KEEP[np.minimum(left, 8)])) + _A
            rows, at = rows[left > 8], at + 8
        for k in np.flatnonzero(sizes > LONG_WORD):
            h[k] = int.from_bytes(hashlib.blake2b(self.word(k), digest_size=8).digest(), "little")
        return h


def as_bytes(column) -> list[bytes]:
    """The texts of an Arrow string column; null counts as empty."""
    import pyarrow as pa

    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]
