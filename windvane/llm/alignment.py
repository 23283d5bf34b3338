"""Vectorised Smith-Waterman local alignment for batches of word sequence pairs."""

import numpy as np

from windvane.llm.words import sizes_to_bounds, concat_ranges

# Per-word match score, substitution penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def align(items: Spans, passages: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's best alignment score and its start and end offsets in the passage.

    Each argument holds a flat word array, plus every pair's start offset and non-zero length in it.

    Passages are concatenated into one row of the scoring matrix, which is updated once per item
    word. Pairs are sorted by descending item length so that the row can shrink as items finish.
    Each cell packs its score in the high bits and its alignment start in the low bits, so
    ``maximum`` propagates both. Horizontal gaps use a running maximum offset by cumulative gap
    penalties, which jump by more than any possible score at passage boundaries.
    """
    order = np.argsort(-items[2], kind="stable")
    item_sizes = items[2][order]
    passage_sizes = passages[2][order]
    bounds = sizes_to_bounds(passage_sizes)
    column = concat_ranges(0, passage_sizes)
    words = passages[0][np.repeat(passages[1][order], passage_sizes) + column]
    item_start = np.repeat(items[1][order], passage_sizes)

    score_scale = 1 << int(passage_sizes.max()).bit_length()
    gap_offsets = (
        np.cumsum(np.where(column == 0, MATCH * item_sizes[0] + 1, GAP)) * score_scale
    )
    row = column + 1
    column_max = np.zeros(len(column), np.int64)
    for item_pos in range(item_sizes[0]):
        num_active = np.searchsorted(-item_sizes, -item_pos)
        active = slice(bounds[num_active])
        diagonal = np.roll(row[active], 1)
        diagonal[bounds[:num_active]] = 0
        is_match = words[active] == items[0][item_start[active] + item_pos]
        diagonal += np.where(is_match, MATCH * score_scale, -MISMATCH * score_scale)
        row = np.maximum(
            np.maximum(diagonal, row[active] - GAP * score_scale), column[active] + 1
        )
        row = np.maximum.accumulate(row + gap_offsets[active]) - gap_offsets[active]
        np.maximum(column_max[active], row, out=column_max[active])

    pair_max = np.maximum.reduceat(column_max, bounds[:-1])
    ends = np.where(
        column_max == np.repeat(pair_max, passage_sizes), column + 1, score_scale
    )
    inverse_order = np.argsort(order)
    scores, starts = np.divmod(pair_max[inverse_order], score_scale)
    return scores, starts, np.minimum.reduceat(ends, bounds[:-1])[inverse_order]
