"""Find repeated substrings of an integer sequence using a suffix array.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). Each pass re-sorts only the
suffixes that are still tied (Larsson and Sadakane, 2007).
"""

import numpy as np

from lapsewatch.llm.arrays import run_offsets


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each adjacent pair."""
    suffix_array, ranks_by_level = _sort_suffixes(symbols)
    lcp = np.zeros(max(len(suffix_array) - 1, 0), np.int64)
    candidate_pairs = np.flatnonzero(
        symbols[suffix_array[:-1]] == symbols[suffix_array[1:]]
    )
    left = suffix_array[candidate_pairs]
    right = suffix_array[candidate_pairs + 1]
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        matches = np.flatnonzero(ranks[left] == ranks[right])
        left[matches] += 1 << level
        right[matches] += 1 << level
    lcp[candidate_pairs] = left - suffix_array[candidate_pairs]
    return suffix_array, lcp


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends, both ascending, of repeated spans not contained in a longer one.

    The occurrences of a repeat form an LCP interval of the suffix array. The depth of the
    innermost interval containing a suffix is the larger of its LCPs with its two neighbours,
    which is the length of the longest repeat starting there. That repeat is maximal unless the
    repeat starting one position earlier contains it.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.zeros(len(suffix_array), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, starts + repeat_lengths[starts]


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and, per level k, each suffix's rank by its first 2**k symbols."""
    n_symbols = len(symbols)
    suffix_array = np.arange(n_symbols)
    tied = np.arange(n_symbols)
    ranks = np.zeros(n_symbols + 1, np.int32)
    keys, ranks_by_level = symbols, []
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[sort_order]]
        group_offsets = run_offsets(keys[sort_order])
        group_sizes = np.diff(group_offsets)
        # Rank 0 is reserved for the empty suffix at the end.
        ranks = ranks.copy()
        ranks[suffix_array[tied]] = np.repeat(tied[group_offsets[:-1]] + 1, group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        suffixes = suffix_array[tied]
        prefix_length = 1 << len(ranks_by_level)
        keys = ranks[suffixes].astype(np.int64) << 32 | ranks[suffixes + prefix_length]
        ranks_by_level.append(ranks)
    return suffix_array, ranks_by_level
