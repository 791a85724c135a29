"""Longest common subsequence (LCS) of two sequences in linear space."""

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def lcs_positions(sequence: Sequence[Hashable], other: Sequence[Hashable]) -> list[int]:
    """Return the positions in ``sequence`` of a longest common subsequence with ``other``."""
    codes = {item: code for code, item in enumerate(set(sequence).intersection(other))}
    if not codes:
        return []
    positions = [position for position, item in enumerate(sequence) if item in codes]
    left, right = (
        np.array([codes[item] for item in items if item in codes])
        for items in (sequence, other)
    )
    return [positions[index] for index in _align(left, right, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield LCS positions in ``left``, shifted by ``offset``, using Hirschberg's algorithm.

    The common prefix and suffix are matched first, which is enough for most pages that share a template.
    """
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end = offset + len(left)
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    yield from range(offset, offset + prefix_len)
    if len(left) == 1 and left[0] in right:
        yield offset + prefix_len
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split = int(
            (
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            ).argmax()
        )
        yield from _align(left[:mid], right[:split], offset + prefix_len)
        yield from _align(left[mid:], right[split:], offset + prefix_len + mid)
    yield from range(end - suffix_len, end)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row
