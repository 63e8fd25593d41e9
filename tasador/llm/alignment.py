"""Alignment of a short pattern of word hashes with its best place in a longer run of words."""

from __future__ import annotations

import numpy as np


def edit_distances(pattern: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Per end position 0..len(text): fewest word edits that turn a stretch of ``text`` ending there into ``pattern``."""
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, word in enumerate(pattern, 1):
        step = np.empty_like(row)
        step[0] = i
        step[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(step - columns) + columns  # words of the text that are skipped
    return row


def best_fit(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """(distance, start, end) of the stretch of ``text`` nearest to ``pattern``; the first one in a tie."""
    ends = edit_distances(pattern, text)
    end = int(np.argmin(ends))
    back = edit_distances(pattern[::-1], text[:end][::-1])
    return int(ends[end]), end - int(np.flatnonzero(back == back.min())[0]), end


def banded_matches(pattern: np.ndarray, text: np.ndarray, diagonal: int, band: int) -> tuple[int, int, int]:
    """(matches, start, end) of the longest common subsequence near ``diagonal`` (text place less pattern place)."""
    width = 2 * band + 1
    best = np.zeros(width + 1, dtype=np.int64)  # by offset from the band's left edge
    first = np.full(width + 1, -1, dtype=np.int64)
    last = np.full(width + 1, -1, dtype=np.int64)
    for i, word in enumerate(pattern):
        left = i + diagonal - band
        new, start, end = np.zeros_like(best), np.full_like(first, -1), np.full_like(last, -1)
        for j in range(width):
            place = left + j
            choices = [(best[j + 1], first[j + 1], last[j + 1])]  # the same text place, one pattern word earlier
            if j:
                choices.append((new[j - 1], start[j - 1], end[j - 1]))
            if 0 <= place < len(text) and text[place] == word:
                choices.insert(0, (best[j] + 1, first[j] if best[j] else place, place))
            new[j], start[j], end[j] = max(choices, key=lambda c: c[0])
        best, first, last = new, start, end
    at = int(np.argmax(best))
    return int(best[at]), int(first[at]), int(last[at]) + 1
