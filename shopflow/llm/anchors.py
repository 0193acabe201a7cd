"""Content-defined anchors: find equal windows without comparing all of them.

Every window of ``window`` symbols contains one anchor: the short core of
symbols whose hash is smallest in it. Equal windows have equal cores at equal
places, and neighbouring windows mostly share theirs. Windows with the same
anchor form a run, so a table of runs, one or two for each hundred symbols,
stands for all windows. Two runs with equal content hold equal windows; only
runs that share a core but differ in content need a closer look.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)
SLAB = 1 << 20  # window starts handled at once


class Runs(NamedTuple):
    """Arrays with one entry per run."""

    document: np.ndarray  # index of the document
    start: np.ndarray  # first window start, in symbols from the document's start
    count: np.ndarray  # number of windows
    core: np.ndarray  # hash of the anchor's core
    content: np.ndarray  # hash of all symbols that the windows cover, and of the anchor's place


@lru_cache(maxsize=3)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2 ** 64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(n, BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> HALF)) * MIX
    return (values ^ (values >> HALF)) * MIX


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the hash of any span; ``symbols`` are 64-bit hashes."""
    up, _ = _powers(max(SLAB * 2, 1 << len(symbols).bit_length()))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[:len(symbols)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice, at: np.ndarray | slice) -> np.ndarray:
    _, down = _powers(max(SLAB * 2, 1 << (len(sums) - 1).bit_length()))
    return (sums[end] - sums[start]) * down[at]


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring keys."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, ~np.uint64(0), np.uint64)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _slab_runs(symbols: np.ndarray, owner_end: np.ndarray, window: int, core: int) -> tuple[np.ndarray, ...]:
    sums = prefix_hashes(symbols)
    n = len(symbols)
    hashes = mix(span_hash(sums, slice(0, n - core + 1), slice(core, n + 1), slice(0, n - core + 1)))
    places = np.arange(len(hashes), dtype=np.uint64)
    anchor = (_sliding_least((hashes & ~np.uint64(0xFFFFFFFF)) | places, window - core + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.arange(len(anchor)) + window <= owner_end[:len(anchor)])
    if not len(starts):
        return (starts,) * 5
    anchor = anchor[starts]
    first = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)])
    last = np.r_[first[1:], len(starts)] - 1
    begin, end, at = starts[first], starts[last] + window, anchor[first]
    content = mix(span_hash(sums, begin, end, begin) + ((end - begin) * 1_000_003 + at - begin).astype(np.uint64) * MIX)
    return begin, starts[last] - begin + 1, hashes[at], content, begin


def find_runs(symbols: np.ndarray, lengths: np.ndarray, window: int, core: int) -> Runs:
    """Runs of all windows inside documents that lie one after the other in ``symbols``.

    Memory stays bounded for documents of any length: where a slab ends, a run is cut in two.
    """
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    parts = []
    for low in range(0, max(len(symbols) - window + 1, 0), SLAB):
        high = min(low + SLAB + window - 1, len(symbols))
        begin, count, cores, content, _ = _slab_runs(symbols[low:high], ends[owner[low:high]] - low, window, core)
        document = owner[begin + low] if len(begin) else begin
        parts.append((document, begin + low - (ends - lengths)[document], count, cores, content))
    if not parts:
        empty = np.zeros(0, np.int64)
        return Runs(empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64))
    return Runs(*[np.concatenate(column) for column in zip(*parts)])
