"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its word range ``[start, stop)`` in the passage."""

    score: int
    start: int
    stop: int


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum score and its first cell, keeping only one matrix row in memory."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for row_idx, word in enumerate(query, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # With a linear gap penalty, horizontal gaps reduce to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = int(row[col_idx]), row_idx, col_idx
    return best


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Align two arrays of word hashes. An exact match is optimal, so it skips the score matrix."""
    start, misaligned = divmod(passage.tobytes().find(query.tobytes()), query.itemsize)
    if start >= 0 and not misaligned:
        return Alignment(MATCH * len(query), start, start + len(query))
    score, query_stop, stop = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_stop][::-1], passage[:stop][::-1])
    return Alignment(score, stop - length, stop)
