"""Byte-pair merges replayed over many words at once, in the order of their ranks."""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict

import numpy as np


def parse_ranks(content: str) -> dict[bytes, int]:
    """Token ranks from a file of ``<base64 token> <rank>`` lines."""
    pairs = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class MergeTable:
    """For each pair of tokens that may merge, the token they merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.bytes_of = [b""] * self.size
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        merges = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left * self.size + right] = rank
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        # Most pairs of neighbours don't merge; a table of their hashes tells so in one look.
        self.may_merge = np.zeros(1 << 22, bool)
        self.may_merge[self._slot(self.pairs)] = True

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs * 0x9E3779B1 >> 20) & ((1 << 22) - 1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair merges into, or -1."""
        pairs = left * self.size + right
        out = np.full(len(pairs), -1)
        maybe = np.flatnonzero(self.may_merge[self._slot(pairs)])
        found = np.minimum(np.searchsorted(self.pairs, pairs[maybe]), len(self.pairs) - 1)
        hit = self.pairs[found] == pairs[maybe]
        out[maybe[hit]] = self.merged[found[hit]]
        return out


def replay(table: MergeTable, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encode every word: token ids one after the other, and the offsets of each word's ids.

    All words lie in one array of symbols, linked to their neighbours. An inverted index
    leads from each mergeable pair to the positions where it occurs. The pairs are merged in
    the order of their ranks, each at all its positions in all words, and only the pairs with
    the touched neighbours enter the index anew. A word thus sees the same merges in the same
    order as if it were encoded alone, lowest rank first and from left to right.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    raw = np.frombuffer(b"".join(words), np.uint8)
    n = len(raw)
    symbol = np.append(table.byte_ids[raw], -1)
    after = np.arange(1, n + 2)
    before = np.arange(-1, n)
    after[ends[lengths > 0] - 1] = n  # n stands for "none": the last symbol, -1, merges with nothing
    before[(ends - lengths)[lengths > 0]] = n
    before = np.append(before, n)[: n + 1]
    after[n] = before[n] = n

    index: dict[int, list[np.ndarray]] = defaultdict(list)
    heap: list[int] = []

    def enter(at: np.ndarray) -> int:
        """Index the pairs that begin at these positions; the least rank among them."""
        at = at[after[at] != n]
        merged = table.lookup(symbol[at], symbol[after[at]])
        at, merged = at[merged >= 0], merged[merged >= 0]
        if not len(at):
            return table.size
        if len(at) > 1:
            order = np.argsort(merged, kind="stable")
            at, merged = at[order], merged[order]
            cuts = np.flatnonzero(merged[1:] != merged[:-1]) + 1
            starts = [0, *cuts.tolist(), len(at)]
        else:
            starts = [0, 1]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            rank = int(merged[a])
            if rank not in index:
                heapq.heappush(heap, rank)
            index[rank].append(at[a:b])
        return int(merged[0])

    enter(np.arange(n))
    while heap:
        rank = heapq.heappop(heap)
        places = index.pop(rank)
        at = places[0] if len(places) == 1 else np.unique(np.concatenate(places))
        # Earlier merges may have changed a place; it still counts if the pair gives this token.
        at = at[(symbol[at] >= 0) & (after[at] != n)]
        at = at[table.lookup(symbol[at], symbol[after[at]]) == rank]
        while len(at):
            # Of places that overlap (as in a run of one letter), the leftmost merges first.
            taken = np.zeros(len(at), bool)
            follows = np.append(False, after[at[:-1]] == at[1:])
            run = np.arange(len(at)) - np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
            taken = run % 2 == 0
            left = at[taken]
            right = after[left]
            symbol[left] = rank
            symbol[right] = -1
            beyond = after[right]
            after[left] = beyond
            before[beyond[beyond != n]] = left[beyond != n]
            touched = before[left]
            enter(np.concatenate([left, touched[touched != n]]))
            at = at[~taken]
            at = at[(symbol[at] >= 0) & (after[at] != n)]
            at = at[table.lookup(symbol[at], symbol[after[at]]) == rank]
    alive = symbol[:n] >= 0
    return symbol[:n][alive], np.concatenate([[0], np.cumsum(alive)])[np.concatenate([[0], ends])]
