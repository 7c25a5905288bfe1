"""Hashes and anchor runs of every fixed-width byte window in a buffer, in numpy.

A window's *anchor* is the start of the 64-byte gram with the smallest hash inside it. Two equal
windows have the same anchor at the same place, wherever they stand, so equal windows can be
looked for among windows that share an anchor. Neighbouring windows mostly share theirs; such a
run of windows is one record instead of one record a byte.
"""

from __future__ import annotations

import numpy as np

GRAM = 64
_BLOCK = 1 << 17
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_POSITION_BITS = 20
_BYTE_KEYS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring (or overlapping) stretches from the hashes of each."""
    mixed = (left ^ (left >> _SHIFT)) * _ODD
    mixed += right
    return mixed


def power_hashes(data: np.ndarray, widths: tuple[int, ...]) -> list[np.ndarray]:
    """For each width (ascending powers of two), the hash of the stretch at every start."""
    found, width, hashes = [], 1, _BYTE_KEYS[data]
    for wanted in widths:
        while width < wanted:
            hashes = join_hashes(hashes[:-width], hashes[width:])
            width *= 2
        found.append(hashes)
    return found


def stretch_hash(hashes: np.ndarray, width: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of each stretch of ``width`` to three times ``width`` bytes, from its parts' hashes."""
    last = starts + lengths - width
    return join_hashes(join_hashes(hashes[starts], hashes[(starts + last) // 2]), hashes[last])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor, for the texts ``data[offsets[i]:offsets[i + 1]]``.

    ``window`` lies between 128 and 256 bytes. Returns per run: ``text`` (index), ``start`` and
    ``last`` (first and last window start, relative to the text), ``gram`` (hash at the anchor) ``shape``
    (hash of all bytes the run covers, with the anchor's place in them) and ``place`` (the anchor,
    relative to ``start``).
    """
    grams = window - GRAM + 1
    lengths = np.diff(offsets)
    out: dict[str, list[np.ndarray]] = {k: [] for k in ("text", "start", "last", "gram", "shape", "place")}
    long_enough = np.flatnonzero(lengths >= window)
    if not len(long_enough):
        return {k: np.empty(0, np.int64) for k in out}
    first, final = offsets[long_enough], offsets[long_enough + 1] - window
    for begin in range(int(first[0]), int(final[-1]) + 1, _BLOCK):
        low = max(begin - 1, 0)
        high = min(begin + _BLOCK + grams, int(final[-1]) + 1)  # window starts looked at
        gram, wide = power_hashes(data[low : min(high + window + grams, len(data))], (GRAM, 128))
        places = np.arange(len(gram), dtype=np.uint64)
        mask = np.uint64((1 << _POSITION_BITS) - 1)
        anchors = (mask - (_sliding_min((gram & ~mask) | (mask - places), grams) & mask)).astype(np.int64)[: high - low]
        changed = np.flatnonzero(np.diff(anchors)) + 1 + low
        opened = first[(first >= low) & (first < high)]
        starts = np.union1d(changed, opened)
        which = np.searchsorted(first, starts, "right") - 1
        ends = np.append(starts[1:], high) - 1
        last = np.minimum(ends, final[which])
        good = (which >= 0) & (starts <= final[which]) & (starts >= begin) & (starts < begin + _BLOCK)
        starts, last, which = starts[good], last[good], which[good]
        anchor = anchors[starts - low]
        shape = stretch_hash(wide, 128, starts - low, last - starts + window)
        place = anchor - (starts - low)
        out["text"].append(long_enough[which])
        out["start"].append(starts - first[which])
        out["last"].append(last - first[which])
        out["gram"].append(gram[anchor].view(np.int64))
        out["shape"].append(join_hashes(shape, (place * window + last - starts).astype(np.uint64)).view(np.int64))
        out["place"].append(place)
    return {k: np.concatenate(v) for k, v in out.items()}
