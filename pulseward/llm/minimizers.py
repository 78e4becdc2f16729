"""Minimizers of byte windows (Roberts et al., 2004).

A window's minimizer is its n-gram with the smallest hash. Identical windows share a minimizer, as do most
adjacent windows, so a run of windows can be shuffled as a single row.
"""

from typing import NamedTuple

import numpy as np

from pulseward.llm.batches import find_run_starts, slice_by_weight

_CACHE_BLOCK_BYTES = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class WindowRuns(NamedTuple):
    """Runs of `n` consecutive windows, each with its `text` index, `start` offset and `minimizer` hash."""

    text: np.ndarray
    start: np.ndarray
    n: np.ndarray
    minimizer: np.ndarray


def doubling_steps(width: int, target: int) -> list[int]:
    """Return the shifts that grow `width` to `target`, at most doubling it at each step."""
    return (
        [step := min(width, target - width), *doubling_steps(width + step, target)]
        if width < target
        else []
    )


def _compute_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> WindowRuns:
    hashes = data.astype(np.uint64)
    for level, step in enumerate(doubling_steps(1, gram)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 1 << level, 1 << 64))
            + hashes[step:]
        )
    hashes *= np.uint64(_HASH_MULTIPLIER)
    # Pack the position into the low 32 bits, so the minimum also gives the argmin and ties go to the leftmost n-gram.
    min_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(1, window - gram + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])

    # A run never contains windows from two different texts, so clip each run to the text containing its minimizer.
    starts = find_run_starts(min_keys)
    positions = (min_keys[starts] & _LOW_32_BITS_MASK).astype(np.int64)
    text_idx = np.searchsorted(offsets, positions, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(min_keys))[: len(starts)],
        offsets[text_idx + 1] - window + 1,
    )
    starts = np.maximum(starts, offsets[text_idx])
    runs = (
        text_idx,
        starts - offsets[text_idx],
        ends - starts,
        hashes[positions].view(np.int64),
    )
    return WindowRuns(*(column[ends > starts] for column in runs))


def window_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> WindowRuns:
    """Group all `window`-byte windows of one or more texts into runs that share a minimizer occurrence.

    Identical windows have their minimizer at the same relative offset, so they are never in the same run.
    """
    parts = []
    for text_slice in slice_by_weight(np.diff(offsets), _CACHE_BLOCK_BYTES):
        bounds = offsets[text_slice.start : text_slice.stop + 1]
        runs = _compute_runs(
            data[bounds[0] : bounds[-1]], bounds - bounds[0], window, gram
        )
        parts.append(runs._replace(text=runs.text + text_slice.start))
    return WindowRuns(*map(np.concatenate, zip(*parts, strict=True)))
