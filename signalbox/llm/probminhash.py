"""Weighted word shingling, ProbMinHash signatures (Ertl, TKDE 2020) and exact similarity.

Similarity is the probability Jaccard index (Moulton and Jiang, ICDM 2018). Shingles are weighted by frequency,
so for texts with no repeated shingles it reduces to the standard Jaccard index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalbox.llm import batches

_HASH_BITS = np.uint64(48)
_SLOT_BITS = np.uint64(20)
_ARRIVALS_PER_PASS = 1 << 16
_MATRIX_CELLS = 1 << 22


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts, sorted by text and hash. Every text has at least one."""

    rows: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray  # Normalized to sum to 1 per text
    bounds: (
        np.ndarray
    )  # Start offset of each text's shingles, followed by the total count


def build_weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build weighted shingles of ``width`` lowercased words. A shorter or empty text yields a single shingle."""
    words = batches.split_words(texts)
    word_hashes = batches.hash_words(
        words._replace(vocabulary=pc.utf8_lower(words.vocabulary))
    )
    # Zero-pad each text so that a short text still fills one window.
    padded_hashes = np.zeros(len(words.ids) + width * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.ids)) + width * words.rows] = word_hashes
    n_windows = np.maximum(words.counts - width + 1, 1)
    rows = np.repeat(np.arange(len(texts)), n_windows)
    n_skipped = words.counts + width - n_windows
    hashes = batches.hash_windows(padded_hashes, width)[
        np.arange(len(rows)) + (np.cumsum(n_skipped) - n_skipped)[rows]
    ]

    keys, counts = np.unique(
        rows.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS),
        return_counts=True,
    )
    rows = (keys >> _HASH_BITS).astype(np.int64)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    return Shingles(rows, keys << (64 - _HASH_BITS), counts / n_windows[rows], bounds)


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the hash of the first shingle to arrive in each slot.

    Two texts match in a slot with probability equal to their similarity. Each shingle arrives at random slots in a
    Poisson process seeded by its hash, with its weight as the rate. The process stops once it passes the earliest
    arrival in every slot, so a text takes about n_shingles + n_slots * ln(n_slots) steps, not n_shingles * n_slots.
    """
    rows, hashes, weights, bounds = shingles
    min_times = np.full((len(bounds) - 1) * n_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    last_times, n_arrivals = np.zeros(len(rows)), 0
    while len(rows):
        n_steps = min(max(_ARRIVALS_PER_PASS // len(rows), 1), n_slots)
        draws = batches.mix64(
            hashes
            + batches.mix64(np.arange(n_arrivals + 1, n_arrivals + n_steps + 1))[
                :, None
            ]
        )
        uniform = ((draws >> _SLOT_BITS).view(np.int64) + 0.5) / 2.0 ** int(
            64 - _SLOT_BITS
        )
        arrival_times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
        cells = rows * n_slots + (
            (draws & ((1 << _SLOT_BITS) - 1)) * np.uint64(n_slots) >> _SLOT_BITS
        ).view(np.int64)
        np.minimum.at(min_times, cells.ravel(), arrival_times.ravel())
        is_earliest = arrival_times == min_times[cells]
        signatures[cells[is_earliest]] = np.broadcast_to(hashes, arrival_times.shape)[
            is_earliest
        ]
        active = arrival_times[-1] < min_times.reshape(-1, n_slots).max(axis=1)[rows]
        rows = rows[active]
        hashes = hashes[active]
        weights = weights[active]
        last_times = arrival_times[-1][active]
        n_arrivals += n_steps
    return signatures.reshape(-1, n_slots)


def probability_jaccard(shingles: Shingles, a: int, b: int) -> float:
    """Return the exact probability Jaccard index of texts ``a`` and ``b``.

    This is the sum over shared shingles s of 1 / (the sum over all shingles t of max(a[t] / a[s], b[t] / b[s])).
    """
    slice_a, slice_b = (slice(*shingles.bounds[row : row + 2]) for row in (a, b))
    _, idx_a, idx_b = np.intersect1d(
        shingles.hashes[slice_a], shingles.hashes[slice_b], True, return_indices=True
    )
    x = shingles.weights[slice_a][idx_a]
    y = shingles.weights[slice_b][idx_b]
    # After sorting by x / y, the maximum is b's term for all earlier shingles and a's term for all later ones.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def compute_similarity_bounds(shingles: Shingles) -> np.ndarray:
    """Compute an upper bound on the similarity of each pair of texts from the weights of their shared shingles.

    The bound is exact, up to single precision, for texts with no repeated shingles.
    """
    n_texts = len(shingles.bounds) - 1
    order = np.argsort(shingles.hashes)
    is_duplicate = np.diff(shingles.hashes[order]) == 0
    order = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    rows = shingles.rows[order]
    hashes = shingles.hashes[order]
    weights = shingles.weights[order]
    columns = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
    overlap = np.zeros((n_texts, n_texts))
    block_size = min(_MATRIX_CELLS // n_texts, 1 << 12)
    for start in range(0, columns.max(initial=-1) + 1, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        matrix = np.zeros((n_texts, columns[block][-1] - start + 1), np.float32)
        matrix[rows[block], columns[block] - start] = weights[block]
        overlap += matrix @ np.sign(matrix).T
    product = overlap * overlap.T
    return np.divide(
        product,
        overlap + overlap.T - product,
        out=np.zeros_like(product),
        where=product > 0,
    )
