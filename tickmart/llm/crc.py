"""CRC-32 of many slices of one byte string at once, from tables of byte contributions.

A CRC is linear: apart from a constant for the length, it is the XOR of one term for
each byte, and that term depends only on the byte and on its distance from the end.
Slices longer than the table are folded block by block.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np

BLOCK = 256
_POLYNOMIAL = 0xEDB88320
_AT_ONCE = 1 << 20


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The term of byte ``b`` at distance ``d`` at ``[d * 256 + b]``, and the constant of each length."""
    table = np.arange(256, dtype="u4")
    for _ in range(8):
        table = (table >> 1) ^ (_POLYNOMIAL * (table & 1)).astype("u4")
    terms = [table]
    for _ in range(BLOCK - 1):
        terms.append((terms[-1] >> 8) ^ table[terms[-1] & 255])
    return np.concatenate(terms), np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], "u4")


def _xor_terms(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The XOR of the terms of each slice; lengths run from 1 to ``BLOCK``."""
    terms, _ = _tables()
    before = np.cumsum(length) - length
    step = np.arange(length.sum()) - np.repeat(before, length)
    byte = data[np.repeat(start, length) + step]
    return np.bitwise_xor.reduceat(terms[(np.repeat(length, length) - 1 - step) * 256 + byte], before)


def _portions(length: np.ndarray) -> Iterator[slice]:
    """Runs of slices of about a megabyte together, so that working arrays stay small."""
    portion = np.cumsum(length) // _AT_ONCE
    edges = np.flatnonzero(np.diff(portion)) + 1
    yield from map(slice, [0, *edges.tolist()], [*edges.tolist(), len(length)])


def crc32_slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for every pair; no slice may be empty."""
    out = np.zeros(len(start), "u4")
    if not len(start):
        return out
    terms, constants = _tables()
    head = (end - start - 1) % BLOCK + 1
    for p in _portions(head):
        out[p] = _xor_terms(data, start[p], head[p]) ^ constants[head[p]]
    at = start + head
    left = np.flatnonzero(at < end)
    while len(left):
        register = ~out[left]
        full = np.full(len(left), BLOCK)
        folded = np.concatenate([_xor_terms(data, at[left][p], full[p]) for p in _portions(full)])
        for k in range(4):  # the register so far acts on the first four bytes of the block
            folded ^= terms[(BLOCK - 1 - k) * 256 + ((register >> (8 * k)) & 255)]
        out[left] = ~folded
        at[left] += BLOCK
        left = left[at[left] < end[left]]
    return out
