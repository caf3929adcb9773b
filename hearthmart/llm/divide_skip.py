"""T-occurrence search within one block of sets using DivideSkip (Li, Lu and Lu, 2008).

To find the sets that share at least T tokens with a query, the query's posting lists are split into long
lists, with a total weight of L < T tokens, and short lists. The short lists are merged with a heap, skipping
sets that cannot reach an overlap of T - L. The long lists are binary searched only for the remaining candidates.

For near-duplicates, most posting lists are similar and dense. Identical lists are therefore deduplicated and
weighted by their token count, and each list stores one bitmap per page of sets instead of one entry per set.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from hearthmart.llm.shingles import find_run_starts

PAGE = 256
# The paper's mu parameter: L = T / (mu * log2(longest list) + 1).
_MU = 0.0085


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudo-random 64-bit values using the SplitMix64 constants."""
    mixed = (values.astype(np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


class InvertedIndex:
    """Posting lists for sets numbered from 0, built from their concatenated `tokens` and their `sizes`.

    An entry is one page of one posting list. Entries are sorted by list and page, and lists by their minimum token.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
        starts = find_run_starts(tokens)
        lengths = np.diff(starts, append=len(tokens))
        signatures = np.add.reduceat(
            _splitmix64(np.arange(len(sizes)))[set_ids], starts
        )
        _, first_indices, counts = np.unique(
            signatures, return_index=True, return_counts=True
        )
        weights = np.zeros(len(starts))
        weights[first_indices] = counts
        mask = (weights > 0) & (lengths > 1)
        self._weights = weights[mask]
        self._lengths = lengths[mask]
        self._least_tokens = tokens[starts[mask]]

        set_ids = set_ids[np.repeat(mask, lengths)]
        list_ids = np.repeat(np.arange(len(self._lengths)), self._lengths)
        set_order = np.argsort(set_ids, kind="stable")
        self._lists_of = np.split(
            list_ids[set_order],
            np.bincount(set_ids, minlength=len(sizes)).cumsum()[:-1],
        )

        self._page_count = len(sizes) // PAGE + 1
        self._keys, entries = np.unique(
            list_ids * self._page_count + set_ids // PAGE, return_inverse=True
        )
        self._bitmaps = np.zeros((len(self._keys), PAGE // 8), np.uint8)
        np.add.at(
            self._bitmaps.ravel(),
            (entries * PAGE + set_ids % PAGE) // 8,
            (128 >> set_ids % 8).astype(np.uint8),
        )
        self._entry_lists = self._keys // self._page_count
        self._entry_pages = (self._keys % self._page_count).tolist()
        self._list_bounds = np.append(
            find_run_starts(self._entry_lists), len(self._keys)
        ).tolist()

    def search(
        self, query_id: int, required: int, id_limit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find the sets with ids below `id_limit` that share at least `required` tokens with set `query_id`.

        For each page, yield the matching ids, their exact overlaps and the minimum token each shares with the query.
        """
        list_ids = self._lists_of[query_id]
        if not id_limit or self._weights[list_ids].sum() < required:
            return
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        max_long_weight = min(
            required - 1, required / (_MU * math.log2(self._lengths[list_ids[0]]) + 1)
        )
        split_index = np.searchsorted(
            self._weights[list_ids].cumsum(), max_long_weight, "right"
        )
        long_lists = list_ids[:split_index]
        short_lists = list_ids[split_index:]
        min_short_overlap = required - self._weights[long_lists].sum()
        for page, short_entries in self._merge_skip(
            short_lists, min_short_overlap, (id_limit - 1) // PAGE
        ):
            short_overlaps, _ = self._count(
                short_entries, slice(id_limit - page * PAGE)
            )
            candidates = np.flatnonzero(short_overlaps >= min_short_overlap)
            if len(candidates):
                entries = np.sort(
                    np.concatenate([short_entries, self._probe(long_lists, page)])
                )
                overlaps, membership = self._count(entries, candidates)
                min_tokens = self._least_tokens[
                    self._entry_lists[entries[membership.argmax(axis=0)]]
                ]
                is_match = overlaps >= required
                yield page * PAGE + candidates[is_match], overlaps[is_match].astype(
                    np.int64
                ), min_tokens[is_match]

    def _count(
        self, entries: np.ndarray, set_offsets: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts over `entries` and the entry-by-set membership matrix for the given sets of a page."""
        membership = np.unpackbits(self._bitmaps[entries], axis=1)[:, set_offsets]
        return self._weights[self._entry_lists[entries]] @ membership, membership

    def _probe(self, list_ids: np.ndarray, page: int) -> np.ndarray:
        """Look up the entries for `page` in the given posting lists by binary search."""
        lookup_keys = list_ids * self._page_count + page
        entries = np.searchsorted(self._keys, lookup_keys)
        return entries[self._keys.take(entries, mode="clip") == lookup_keys]

    def _merge_skip(
        self, list_ids: np.ndarray, min_weight: float, last_page: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each page, with its entries, whose posting lists have a total weight of at least `min_weight`."""
        pages = self._entry_pages
        bounds = self._list_bounds
        heap = [
            (pages[bounds[list_id]], bounds[list_id], bounds[list_id + 1], weight)
            for list_id, weight in zip(
                list_ids.tolist(), self._weights[list_ids].tolist()
            )
        ]
        heapify(heap)
        while heap and (page := heap[0][0]) <= last_page:
            popped, total_weight = [], 0.0
            while heap and (
                heap[0][0] == page or total_weight + heap[0][3] < min_weight
            ):
                popped.append(heappop(heap))
                total_weight += popped[-1][3]
            if total_weight >= min_weight:
                yield page, np.array([entry for _, entry, _, _ in popped])
            elif not heap:
                return
            # If the popped lists cannot reach the threshold together, skip ahead to the next list's page.
            next_page = page + 1 if total_weight >= min_weight else heap[0][0]
            for _, entry, end, weight in popped:
                if (entry := bisect_left(pages, next_page, entry, end)) < end:
                    heappush(heap, (pages[entry], entry, end, weight))
