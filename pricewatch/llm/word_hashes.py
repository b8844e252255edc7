"""Hashes of all words of many texts at once, with numpy.

A run of symbols hashes to a polynomial of its symbols modulo 2**64. Running
sums give it for every run, so no word becomes a Python object.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes handled at a time; a longer text is cut at white space.
CHUNK = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to n at least."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(n, CHUNK + 64), base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """The finishing steps of a common 64-bit hash: every input bit moves every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Runs:
    """Running sums over ``codes``; ``hashes`` gives the hash of any runs of it."""

    def __init__(self, codes: np.ndarray):
        powers, self._inverse = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mixed(codes.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mixed(total + (ends - starts).astype(np.uint64))


def edges(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    steps = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    return steps[::2], steps[1::2]


def _pieces(texts: Sequence[str | None]) -> Iterator[tuple[int, bytes]]:
    """(number of the text, bytes of it), long texts cut at white space."""
    for i, text in enumerate(texts):
        data, at = (text or "").encode("utf-8", "surrogatepass"), 0
        while len(data) - at > CHUNK and (cut := _SPACE.search(data, at + CHUNK)):
            yield i, data[at:cut.start()]
            at = cut.start()
        yield i, data[at:]


def word_hashes(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the text, hashes of its words in order), for each text.

    Words stand between ASCII white space; A-Z count as a-z.
    """
    waiting, size, parts, current = [], 0, [], 0

    def hashed(pieces: list[tuple[int, bytes]]) -> Iterator[tuple[int, np.ndarray]]:
        codes = np.frombuffer(b" ".join(p for _, p in pieces).lower(), np.uint8)
        starts, ends = edges(~_IS_SPACE[codes])
        hashes = Runs(codes).hashes(starts, ends)
        cuts = np.searchsorted(starts, np.cumsum([len(p) + 1 for _, p in pieces]))
        yield from zip((i for i, _ in pieces), np.split(hashes, cuts[:-1]))

    def chunks() -> Iterator[tuple[int, np.ndarray]]:
        nonlocal waiting, size
        for i, piece in _pieces(texts):
            waiting.append((i, piece))
            size += len(piece)
            if size >= CHUNK:
                yield from hashed(waiting)
                waiting, size = [], 0
        if waiting:
            yield from hashed(waiting)

    for i, hashes in chunks():
        if i != current:
            yield current, np.concatenate(parts)
            parts, current = [], i
        parts.append(hashes)
    if parts:
        yield current, np.concatenate(parts)
