"""A compressed FM-index (Ferragina and Manzini, 2000) over the passages of one shard.

All operations are vectorized, so thousands of passages can be searched in one batch.
"""

from __future__ import annotations

import numpy as np

from riverloom.llm.words import sizes_to_offsets, ranges


class WaveletTree:
    """Supports rank queries on a sequence that contains every symbol from 0 to its maximum.

    Each node splits its symbols at their weighted median, so frequent symbols get short codes and
    the encoded size is within two bits per symbol of the sequence's entropy.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = sizes_to_offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        levels, num_nodes = [], 1
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            splits = np.searchsorted(self.smaller, self.smaller[low] + sizes // 2).clip(
                low + 1, high - 1
            )
            bits = symbols >= np.repeat(splits, sizes)
            # The next level stores all left children first, followed by all right children.
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            is_internal = high - low > 1
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
            symbols = symbols[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            levels.append(
                (
                    bits,
                    sizes,
                    splits,
                    np.where(is_internal, num_nodes + is_internal.cumsum() - 1, 0)
                    .reshape(2, -1)
                    .T,
                )
            )
            low = low[is_internal]
            high = high[is_internal]
            num_nodes = num_nodes + is_internal.sum()

        bits, sizes, splits, children = map(np.concatenate, zip(*levels))
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before_word = sizes_to_offsets(np.bitwise_count(self._words))
        self._splits = splits.astype(np.int32)
        self._children = children.astype(np.int32).ravel()
        self._starts = sizes_to_offsets(sizes)[:-1]
        self._ones_before_node = self._ones(self._starts)

    @property
    def bits(self) -> int:
        """The size of the encoded sequence in bits."""
        return 64 * len(self._words)

    def narrow(
        self, symbols: np.ndarray, intervals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's rank at both ends of its interval, and the count of smaller symbols in that interval.

        ``intervals`` has one column per symbol.
        """
        ranks = np.empty_like(intervals)
        smaller_counts = np.zeros(len(symbols), np.int64)
        active = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.intp)
        while len(active):
            go_right = symbols >= self._splits[nodes]
            ones = (
                self._ones(intervals + self._starts[nodes])
                - self._ones_before_node[nodes]
            )
            zeros = intervals - ones
            smaller_counts[active] += (zeros[1] - zeros[0]) * go_right
            intervals = np.where(go_right, ones, zeros)
            nodes = self._children[2 * nodes + go_right].astype(np.intp)
            if not nodes.all():
                done = np.flatnonzero(nodes == 0)
                pending = np.flatnonzero(nodes)
                ranks[:, active[done]] = intervals.take(done, axis=1)
                active = active[pending]
                nodes = nodes[pending]
                symbols = symbols[pending]
                intervals = intervals.take(pending, 1)
        return ranks, smaller_counts

    def _ones(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before_word[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class RangeMinTree:
    """A segment tree for finding the nearest value below a threshold. The sequence must begin and end with 0."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << len(values).bit_length()
        levels = [np.pad(values, (0, self._leaves - len(values)))]
        while len(levels[0]) > 1:
            levels.insert(0, np.minimum(levels[0][::2], levels[0][1::2]))
        self._nodes = np.concatenate([levels[0], *levels])
        self.values = self._nodes[self._leaves :]

    def nearest_below(
        self, positions: np.ndarray, thresholds: np.ndarray, step: int
    ) -> np.ndarray:
        """Search from each position in direction ``step`` (1 or -1) for the first value below its threshold.

        Returns the positions of those values. Thresholds must be positive.
        """
        nodes = positions + self._leaves
        near_child = int(step < 0)
        active = np.flatnonzero(self._nodes[nodes] >= thresholds)
        while len(active):
            next_nodes = nodes[active] + step
            nodes[active] = next_nodes = np.where(
                next_nodes & 1 == near_child, next_nodes >> 1, next_nodes
            )
            active = active[self._nodes[next_nodes] >= thresholds[active]]
        active = np.flatnonzero(nodes < self._leaves)
        while len(active):
            next_nodes = 2 * nodes[active] + near_child
            nodes[active] = next_nodes = next_nodes + step * (
                self._nodes[next_nodes] >= thresholds[active]
            )
            active = active[next_nodes < self._leaves]
        return nodes - self._leaves


class FmIndex:
    """Indexes the passages ``ids[offsets[i]:offsets[i + 1]]``, where passage ``i`` belongs to ``owners[i]``.

    ``ids`` must contain every value from 0 to its maximum. Neither the ids nor their suffix array are
    stored. The index holds only the Burrows-Wheeler transform and the owners as wavelet trees, plus
    the longest common prefix (LCP) array.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        sizes = np.diff(offsets) + 1
        text = np.insert(ids.astype(np.int32) + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_array(text)
        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._owner_tree = WaveletTree(
            np.repeat(owner_ranks.astype(np.int32), sizes)[suffix_array]
        )
        self._shared = RangeMinTree(
            np.pad(lcp, 1).astype(np.min_scalar_type(sizes.max()))
        )
        self._everything = np.array([[0], [len(text)]])

    def matching_statistics(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        owner_limits: np.ndarray,
        at_least: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word of each query.

        Query ``i`` is ``ids[starts[i]:starts[i] + sizes[i]]`` and only matches passages whose owner is
        less than ``owner_limits[i]``. Results are concatenated in query order.

        Each query is scanned right to left. The match is extended by a backward-search step where possible,
        and otherwise falls back to the parent LCP interval (Ohlebusch et al., 2010). The scan stops early,
        leaving zeros, once the rest of a query cannot contain a match of ``at_least`` words.
        """
        symbols = ids[ranges(starts, sizes)].astype(np.int32) + 1
        query_offsets = sizes_to_offsets(sizes)[:-1]
        statistics = np.zeros(len(symbols), np.int32)
        max_owner_ranks = np.searchsorted(self._owners, owner_limits) - 1
        remaining = np.where(max_owner_ranks >= 0, sizes, 0)
        match_lengths = np.zeros(len(sizes), np.int64)
        intervals = np.repeat(self._everything, len(sizes), axis=1)
        while len(
            active := np.flatnonzero(
                (remaining > 0) & (remaining + match_lengths >= at_least)
            )
        ):
            positions = query_offsets[active] + remaining[active] - 1
            narrowed, found = self._step(
                symbols[positions],
                intervals.take(active, axis=1),
                max_owner_ranks[active],
            )
            extended = active[found]
            mismatched = active[~found]
            intervals[:, extended] = narrowed[:, found]
            remaining[active] -= found | (match_lengths[active] == 0)
            match_lengths[extended] += 1
            statistics[positions[found]] = match_lengths[extended]
            intervals[:, mismatched], match_lengths[mismatched] = self._enclosing(
                intervals.take(mismatched, axis=1)
            )
        return statistics

    def _step(
        self, symbols: np.ndarray, intervals: np.ndarray, max_owner_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prepend a symbol to each match and check that it still occurs for an owner up to ``max_owner_ranks``."""
        clamped = np.minimum(symbols, len(self.transform.smaller) - 2)
        narrowed = (
            self.transform.narrow(clamped, intervals)[0]
            + self.transform.smaller[clamped]
        )
        occurrences = (narrowed[1] - narrowed[0]) * (clamped == symbols)
        found = occurrences > 0
        to_recheck = np.flatnonzero(found & (occurrences < intervals[1] - intervals[0]))
        ranks, smaller_counts = self._owner_tree.narrow(
            max_owner_ranks[to_recheck], narrowed.take(to_recheck, axis=1)
        )
        found[to_recheck] = smaller_counts + ranks[1] - ranks[0] > 0
        return narrowed, found

    def _enclosing(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix that occurs more often than the match."""
        lengths = self._shared.values[intervals].max(axis=0)
        parent_intervals = np.repeat(self._everything, len(lengths), axis=1)
        non_root = np.flatnonzero(lengths)
        for side, step in enumerate((-1, 1)):
            parent_intervals[side, non_root] = self._shared.nearest_below(
                intervals[side, non_root], lengths[non_root], step
            )
        return parent_intervals, lengths


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with the LCP array of adjacent suffixes.

    Each 0 terminates a passage and is treated as a unique symbol, so matches never span passages.
    """
    terminator_counts = (text == 0).cumsum()
    keys = np.where(text == 0, terminator_counts, text + terminator_counts[-1])
    suffix_array = np.argsort(keys)
    ranks_by_level = []
    while True:
        ranks = np.empty(len(text), np.int32)
        ranks[suffix_array] = sizes_to_offsets(np.diff(keys[suffix_array]) > 0)
        if ranks[suffix_array[-1]] == len(text) - 1:
            break
        keys = (ranks.astype(np.int64) << 32) | np.roll(
            ranks, -(1 << len(ranks_by_level))
        )
        suffix_array = suffix_array[np.argsort(keys[suffix_array], kind="stable")]
        ranks_by_level.append(ranks)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp
