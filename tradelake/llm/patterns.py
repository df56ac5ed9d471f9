"""Choose which piece lengths to pack into the same sequence, using only the length histogram.

Implements non-negative least squares histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). Its cost depends on the sequence length and not on the number of documents.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# Limits the size of the least-squares problem for long sequences. Rarer lengths are packed with the residuals.
MAX_FITTED_LENGTHS = 1024
_TOLERANCE = 1e-7


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``count`` pieces for each ``(length, count)`` in ``parts``."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def choose_patterns(histogram: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that cover the histogram exactly, using few sequences of ``capacity`` tokens.

    The result has at most ``MAX_FITTED_LENGTHS`` fitted patterns, plus up to two more per distinct length.
    """
    remaining = Counter(histogram)
    top_lengths = sorted(
        remaining.keys() - {capacity}, key=lambda length: (-remaining[length], length)
    )[:MAX_FITTED_LENGTHS]
    candidates = full_patterns(top_lengths, capacity)
    counts = np.zeros(capacity + 1)
    counts[top_lengths] = [remaining[length] for length in top_lengths]
    selected, repeats = fit_repeats(candidates, counts)

    patterns = []
    for i in np.argsort(-repeats, kind="stable"):
        parts = Counter(length for length in candidates[selected[i]].tolist() if length)
        # Round down and cap by the remaining piece counts, so that every allocated slot is filled.
        if num_sequences := min(
            int(repeats[i] + 1e-3),
            *(remaining[length] // count for length, count in parts.items()),
        ):
            patterns.append(PackingPattern(tuple(parts.items()), num_sequences))
            remaining.subtract(
                {length: count * num_sequences for length, count in parts.items()}
            )
    return patterns + best_fit_decreasing(+remaining, capacity)


def full_patterns(lengths: list[int], capacity: int) -> np.ndarray:
    """Return all combinations of up to three lengths that sum to ``capacity``, as descending, zero-padded rows."""
    valid_lengths = np.array(sorted({0, *lengths}))
    shortest, middle = (
        valid_lengths[index] for index in np.triu_indices(len(valid_lengths))
    )
    longest = capacity - shortest - middle
    return np.column_stack([longest, middle, shortest])[
        (longest >= middle) & np.isin(longest, valid_lengths)
    ]


def fit_repeats(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern indices and positive repeat counts that minimize the squared error against ``counts``.

    Uses the Lawson-Hanson active-set method, which selects at most one pattern per length and so loses little to
    rounding. A factor F of the inverse Gram matrix, F F', is updated incrementally instead of solving from scratch.
    """
    columns = np.ascontiguousarray(patterns.T)
    rhs = counts[columns].sum(axis=0)
    factor = np.zeros((len(np.unique(patterns)),) * 2)
    selected = np.empty(0, np.int64)
    repeats = np.empty(0)
    for _ in range(8 * len(factor)):
        residual = counts - np.bincount(
            patterns[selected].ravel(), np.repeat(repeats, 3), len(counts)
        )
        residual[0] = 0
        gains = residual.take(columns).sum(axis=0)
        best = gains.argmax()
        if gains[best] <= _TOLERANCE * counts.max() or not _add_to_factor(
            factor, patterns[selected], patterns[best]
        ):
            break
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0.0)
        while True:
            active_factor = factor[: len(selected), : len(selected)]
            unconstrained = active_factor @ (rhs[selected] @ active_factor)
            negative = np.flatnonzero(unconstrained < 0)
            if not negative.size:
                repeats = unconstrained
                break
            # Step towards the unconstrained solution until a repeat count reaches zero, then drop that pattern.
            steps = repeats[negative] / (repeats[negative] - unconstrained[negative])
            repeats = np.maximum(repeats + steps.min() * (unconstrained - repeats), 0)
            drop_index = negative[steps.argmin()]
            _drop_from_factor(active_factor, drop_index)
            selected[drop_index], repeats[drop_index] = selected[-1], repeats[-1]
            selected, repeats = selected[:-1], repeats[:-1]
    return selected, repeats


def _add_to_factor(
    factor: np.ndarray, selected: np.ndarray, pattern: np.ndarray
) -> bool:
    """Add a pattern to the factor in place, or return False if it is linearly dependent on the selected patterns."""
    size = len(selected)
    lengths = pattern[pattern > 0]
    dot_products = (selected[:, :, None] == lengths).sum(axis=(1, 2))
    nonzero = np.flatnonzero(dot_products)
    projection = dot_products[nonzero] @ factor[nonzero, :size]
    residual_norm_sq = (lengths[:, None] == lengths).sum() - projection @ projection
    if residual_norm_sq <= _TOLERANCE**2:
        return False
    factor[size, :size] = 0
    factor[: size + 1, size] = np.append(
        -(factor[:size, :size] @ projection), 1
    ) / np.sqrt(residual_norm_sq)
    return True


def _drop_from_factor(factor: np.ndarray, drop_index: int) -> None:
    """Remove a pattern from the factor in place.

    A Householder reflection maps row ``drop_index`` onto the last column so that both can be discarded. The last row
    replaces the dropped row.
    """
    reflector = factor[drop_index].copy()
    reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
    factor[drop_index] = factor[-1]
    factor -= np.outer(factor @ reflector, reflector * (2 / (reflector @ reflector)))


def best_fit_decreasing(
    histogram: dict[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing on a histogram, filling sequences with the same layout in bulk."""
    by_free_space = defaultdict(list)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            space = min(
                (
                    space
                    for space, patterns in by_free_space.items()
                    if patterns and space >= length
                ),
                default=capacity,
            )
            parts, repeats = (
                by_free_space[space].pop()
                if space < capacity
                else PackingPattern((), count)
            )
            per_sequence = min(space // length, count)
            num_filled = min(repeats, count // per_sequence)
            by_free_space[space - per_sequence * length].append(
                PackingPattern((*parts, (length, per_sequence)), num_filled)
            )
            if parts and num_filled < repeats:
                by_free_space[space].append(PackingPattern(parts, repeats - num_filled))
            count -= num_filled * per_sequence
    return [pattern for patterns in by_free_space.values() for pattern in patterns]
