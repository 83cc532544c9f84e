"""Suffix array (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP array construction for a single shard.

A suffix is *S-type* if it sorts before the next suffix, and *L-type* otherwise. An S-type suffix that follows
an L-type suffix is *LMS* (leftmost S-type). Once the LMS suffixes are sorted, two induction passes sort the rest.
"""

import numpy as np

from gatehold.llm.arrays import expand_counts, lengths_to_offsets, sliding_uint64

_PENDING = -1


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes its type from the next different symbol."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _induction_pass(
    slots: np.ndarray, prev_bucket: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan the slots and insert each suffix's predecessor at the head of its bucket, skipping negative buckets.

    All slots before the first pending one are final, so they are processed as one vectorised batch.
    """
    offset, lookahead = 0, 1
    while offset < len(slots):
        batch = slots[offset : offset + lookahead]
        if batch[first_pending := batch.argmin()] == _PENDING:
            batch = batch[:first_pending]
        offset = offset + len(batch)
        lookahead = 2 * len(batch) + 256
        buckets = prev_bucket[batch]
        active = np.flatnonzero(buckets >= 0)
        active = active[buckets[active].argsort(kind="stable")]
        buckets = buckets[active]
        targets = (
            bucket_heads[buckets]
            + np.arange(len(buckets))
            - buckets.searchsorted(buckets)
        )
        slots[targets] = batch[active] - 1
        bucket_heads[buckets] = targets + 1


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    lms_positions: np.ndarray,
    bucket_offsets: np.ndarray,
) -> np.ndarray:
    """Induce the order of all suffixes from the given order of the LMS suffixes."""
    n = len(text)
    l_counts = np.bincount(text[~is_s_type], minlength=len(bucket_offsets) - 1)
    sub_bucket_sizes = np.column_stack(
        [l_counts, np.diff(bucket_offsets) - l_counts]
    ).ravel()
    is_s_slot = np.repeat(np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes)
    # Suffix 0 induces nothing, so it is a safe placeholder for slots that the first pass must skip.
    slots = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    seeds = lms_positions[text[lms_positions].argsort(kind="stable")]
    symbols, index_in_bucket = expand_counts(np.bincount(text[seeds]))
    slots[bucket_offsets[symbols] + l_counts[symbols] + index_in_bucket] = seeds
    _induction_pass(
        slots, np.roll(np.where(is_s_type, -1, text), 1), bucket_offsets[:-1].copy()
    )
    slots[1:][is_s_slot[1:]] = _PENDING
    prev_bucket = np.roll(np.where(is_s_type, text, -1), 1)
    prev_bucket[0] = -1
    _induction_pass(slots[::-1], prev_bucket, n - bucket_offsets[1:])
    return slots


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the LMS substrings, given their sort order. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    differs = lengths[1:] != lengths[:-1]
    pair_index, offset = expand_counts(np.where(differs, 0, lengths[1:]))
    differs[
        pair_index[
            text[starts[pair_index] + offset] != text[starts[pair_index + 1] + offset]
        ]
    ] = True
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[order] = lengths_to_offsets(differs)
    return ranks


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel."""
    counts = np.bincount(text)
    bucket_offsets = lengths_to_offsets(counts)
    if counts.max() == 1:
        order = np.empty(len(text), np.int32)
        order[bucket_offsets[text]] = np.arange(len(text))
        return order
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    substring_order = lms_indices[
        _induced_sort(text, is_s_type, lms_positions, bucket_offsets)
    ]
    ranks = _rank_lms_substrings(
        text, lms_positions, substring_order[substring_order >= 0]
    )
    return _induced_sort(
        text, is_s_type, lms_positions[_sort_suffixes(ranks)], bucket_offsets
    )


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. The input must be under 2**31 bytes."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each suffix pair, comparing 8-byte words and then single bytes."""
    lengths = np.zeros(len(left), np.int64)
    max_lengths = len(data) - np.maximum(left, right)
    for step, values in ((8, sliding_uint64(data)), (1, data)):
        active = np.flatnonzero(lengths + step <= max_lengths)
        while len(active):
            active = active[
                values[left[active] + lengths[active]]
                == values[right[active] + lengths[active]]
            ]
            lengths[active] += step
            active = active[lengths[active] + step <= max_lengths[active]]
    return lengths


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array, indexed by text position.

    If both suffixes are preceded by the same byte, the value is the previous position's minus one. Only the
    remaining (irreducible) values need a direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    n = len(data)
    positions = np.arange(n)
    predecessors = np.full(n, n)
    predecessors[order[1:]] = order[:-1]
    is_boundary = (positions == 0) | (predecessors == 0) | (predecessors == n)
    irreducible = np.flatnonzero(
        is_boundary | (data[positions - 1] != data[predecessors - 1])
    )
    match_ends = np.zeros(n, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions
