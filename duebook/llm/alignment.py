"""Smith-Waterman local alignment of two word sequences in linear space."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def find_best_alignment_end(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best local score and the exclusive query and passage end offsets of its first occurrence."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, start=1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # With a linear gap penalty, the best horizontal gap score reduces to a running maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = int(row[passage_end]), query_end, passage_end
    return best


def align(
    query: np.ndarray, passage: np.ndarray, needed: float
) -> tuple[int, int, int] | None:
    """Return the best score and its start and end offsets in the passage, or None if the score is below ``needed``."""
    passage_words = set(passage.tolist())
    if MATCH * sum(word in passage_words for word in query.tolist()) < needed:
        return None
    score, query_end, passage_end = find_best_alignment_end(query, passage)
    if score < needed:
        return None
    _, _, length = find_best_alignment_end(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return score, passage_end - length, passage_end
