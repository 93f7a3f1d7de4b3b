"""Word and shingle hashes of many texts at once, computed over their UTF-8 bytes with numpy.

A word's hash depends only on its bytes (after A-Z are lower-cased), so hashes agree
between tasks and runs. Word separators are ASCII bytes, which never occur inside a
multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_CHUNK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = 0xD6E8FEB86659FD93

#: Bytes that separate words of running text: the space and 0x09 to 0x0D.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII byte but letters and digits.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER += np.uint64(1)  # a zero byte must count too


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, kept as far as any chunk needed them."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, _CHUNK_BYTES + (_CHUNK_BYTES >> 2))
            factors = np.full(size, _BASE, np.uint64)
            inverse = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            factors[0] = inverse[0] = 1
            cls.up, cls.down = np.cumprod(factors), np.cumprod(inverse)
        return cls.up, cls.down


def _chunks(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass") if text else b""
        if chunk and size + len(raw) > _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(raw)
        size += len(raw) + 1
    if chunk:
        yield chunk


def hashed_words(texts: Sequence[str | None], separators: np.ndarray = WHITE_SPACE
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per group of consecutive texts: the hashes of all their words, and the offsets at
    which each text's words begin (one more entry than texts). Missing texts have no words."""
    gap = bytes([int(separators.argmax())])
    for chunk in _chunks(texts):
        data = np.frombuffer(gap.join(chunk) + gap, np.uint8)
        up, down = _Powers.upto(len(data) + 1)
        inside = ~separators[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]  # the last byte is a separator
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LOWER[data] * up[:len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        firsts = np.cumsum([0, *(len(raw) + 1 for raw in chunk)])
        yield hashes, np.searchsorted(starts, firsts)


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted 64-bit hashes. A text with
    fewer words has its whole word sequence as its only shingle, one without words none."""
    for words, bounds in hashed_words(texts):
        joined = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        factor = 1
        for i in range(size):
            joined += words[i:i + len(joined)] * np.uint64(factor)
            factor = factor * _STEP % (1 << 64)
        joined = mix(joined)
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if hi - lo >= size:
                found = np.sort(joined[lo:hi - size + 1])
                yield found[np.diff(found, prepend=~found[:1]) != 0]
            elif hi > lo:
                factors = np.array([pow(_STEP, i + 1, 1 << 64) for i in range(hi - lo)], np.uint64)
                yield mix(np.array([(words[lo:hi] * factors).sum() + np.uint64(hi - lo)], np.uint64))
            else:
                yield words[:0]


def hash_phrase(phrase: str, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """The hashes of one phrase's words."""
    return next(hashed_words([phrase], separators))[0]
