"""Sorting one block of suffixes by a bounded prefix, with a difference cover for long ties."""

from __future__ import annotations

import numpy as np

#: Period and members of the difference cover: any two residues meet in it at one common shift.
PERIOD = 16
COVER = (0, 1, 2, 5, 8)
#: Bytes that the ranks of the sampled suffixes tell apart.
RANK_DEPTH = 80

_SLOT = np.full(PERIOD, -1)
_SLOT[list(COVER)] = np.arange(len(COVER))


def _common_shift(i: int, j: int) -> int:
    """The least shift that takes both residues into the cover."""
    return next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER)


_SHIFT = np.array([[_common_shift(i, j) for j in range(PERIOD)] for i in range(PERIOD)])


def _dense(*keys: np.ndarray) -> np.ndarray:
    """Ranks without gaps by the keys, most significant first; equal keys get equal ranks."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    new = np.zeros(len(order), bool)
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(new, dtype=np.int32)
    return ranks


def _cover_ranks(words: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the sampled suffixes by their first RANK_DEPTH bytes, found by prefix doubling."""
    at = (np.arange(length // PERIOD + 1)[:, None] * PERIOD + np.array(COVER)).ravel()
    ranks = _dense(words[at], words[at + 8])

    def join(shift: int) -> np.ndarray:
        later = np.zeros_like(ranks)
        step = shift // PERIOD * len(COVER)
        later[: len(ranks) - step] = ranks[step:]
        return _dense(ranks.astype(np.int64) << 32 | later)

    for shift in (16, 32, RANK_DEPTH - 64):
        ranks = join(shift)
    return ranks


def _ties(order: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What shares its group with others, and its group's number. ``new`` marks where groups begin."""
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(order)))
    keep = np.repeat(sizes > 1, sizes)
    return order[keep], np.repeat(np.arange(np.count_nonzero(sizes > 1)), sizes[sizes > 1])


def repeated_suffixes(text: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Marks each suffix whose first ``depth`` bytes also begin an earlier one in ``suffixes``.

    The suffixes are sorted by their first PERIOD bytes. Ties go on by three-way partition
    around a pivot: two suffixes compare by the ranks of the sampled suffixes at the shift
    where both meet the difference cover, then by the few bytes that these don't reach. So
    memory stays a small multiple of the text, however long the common prefixes are.
    """
    if not RANK_DEPTH + PERIOD - 1 < depth:
        raise ValueError(f"depth must be at least {RANK_DEPTH + PERIOD}")
    repeated = np.zeros(len(suffixes), bool)
    if len(suffixes) < 2:
        return repeated
    padded = text + bytes(2 * PERIOD + 8)
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    ranks = _cover_ranks(words, len(text))
    tails = [*range(RANK_DEPTH, depth - 8, 8), depth - 8]

    def rank_at(at: np.ndarray) -> np.ndarray:
        return ranks[at // PERIOD * len(COVER) + _SLOT[at % PERIOD]]

    head = words[suffixes].astype(np.uint64)
    order = np.argsort(head)
    head = head[order]
    order, group = _ties(order, np.append(True, head[1:] != head[:-1]))
    head = words[suffixes[order] + 8].astype(np.uint64)
    sort = np.lexsort((head, group))
    order, head = order[sort], head[sort]
    order, group = _ties(order, np.append(True, (head[1:] != head[:-1]) | (group[1:] != group[:-1]))[: len(order)])
    while len(order):
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        sizes = np.diff(np.append(starts, len(order)))
        here, pivot = suffixes[order], np.repeat(suffixes[order[starts + sizes // 2]], sizes)
        shift = _SHIFT[here % PERIOD, pivot % PERIOD]
        a, b = rank_at(here + shift), rank_at(pivot + shift)
        side = (a > b).astype(np.int8) - (a < b)
        for tail in tails:
            same = np.flatnonzero(side == 0)
            a, b = words[here[same] + tail], words[pivot[same] + tail]
            side[same] = (a > b).astype(np.int8) - (a < b)
        equal = side == 0
        members, classes = order[equal], group[equal]
        first = np.minimum.reduceat(members, np.flatnonzero(np.append(True, classes[1:] != classes[:-1])))
        repeated[members] = True
        repeated[first] = False
        order, key = order[~equal], group[~equal] * 2 + (side[~equal] > 0)
        sort = np.argsort(key, kind="stable")
        order, key = order[sort], key[sort]
        order, group = _ties(order, np.append(True, key[1:] != key[:-1])[: len(order)])
    return repeated
