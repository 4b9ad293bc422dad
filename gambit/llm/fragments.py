"""Groups of tokens of two tokenizers that cover the same bytes, and how parts of a text compose.

A group ends where a token of both tokenizers ends. Part of a text gives a ``Fragment``: the
tokens up to its first such end, whose group may have begun earlier, the groups closed within
it, and the tokens after its last one. Fragments compose associatively, so those of a long text
can be joined in any grouping, on any machine.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Groups with more pairs of tokens than this are counted by distinct ids.
LARGE_GROUP = 1 << 14
#: Ids are below this, so a pair of them is one integer.
ID_LIMIT = 1 << 20


@dataclass(frozen=True)
class Tokens:
    """Tokens of both tokenizers, and the byte of the text before which each of them ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([getattr(self, f), getattr(other, f)]) for f in ("a", "a_ends", "b", "b_ends")))

    def between(self, after: int, upto: int) -> Tokens:
        a0, a1 = np.searchsorted(self.a_ends, [after, upto], side="right")
        b0, b1 = np.searchsorted(self.b_ends, [after, upto], side="right")
        return Tokens(self.a[a0:a1], self.a_ends[a0:a1], self.b[b0:b1], self.b_ends[b0:b1])


@dataclass(frozen=True)
class Closed:
    """Finished groups: their text, how many there are, and how often each pair of ids is linked."""

    groups: tuple[str, ...]
    n_groups: int
    pairs: np.ndarray
    links: np.ndarray

    def __add__(self, other: Closed) -> Closed:
        pairs, at = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        links = np.bincount(at, np.concatenate([self.links, other.links]), len(pairs)).astype(np.int64)
        return Closed(self.groups + other.groups, self.n_groups + other.n_groups, pairs, links)


NO_TOKENS = Tokens(*(np.zeros(0, np.int64) for _ in range(4)))
NO_GROUPS = Closed((), 0, np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass(frozen=True)
class Fragment:
    """What part of a text gives. Without any common end, all its tokens are in ``prefix``."""

    met: bool
    prefix: Tokens
    closed: Closed
    suffix: Tokens
    n_a: int
    n_b: int
    exact: bool = True


def fragment(tokens: Tokens) -> Fragment:
    """The fragment of consecutive tokens."""
    common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    sizes = len(tokens.a), len(tokens.b)
    if not len(common):
        return Fragment(False, tokens, NO_GROUPS, NO_TOKENS, *sizes)
    first, last, beyond = int(common[0]), int(common[-1]), np.iinfo(np.int64).max
    return Fragment(True, tokens.between(-1, first), close(tokens.between(first, last)), tokens.between(last, beyond), *sizes)


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring parts of a text."""
    seam = fragment((left.suffix if left.met else left.prefix) + right.prefix)
    if not left.met:
        both = seam
    elif seam.met:
        # The left part closed a group just before the seam, so the seam's first group is whole.
        both = replace(left, closed=left.closed + close(seam.prefix) + seam.closed, suffix=seam.suffix)
    else:
        both = replace(left, suffix=seam.prefix)
    if right.met:
        both = replace(both, closed=both.closed + right.closed, suffix=right.suffix)
    return replace(both, n_a=left.n_a + right.n_a, n_b=left.n_b + right.n_b, exact=left.exact and right.exact)


def close(tokens: Tokens) -> Closed:
    """All groups of tokens that begin and end at common ends."""
    if not len(tokens.a):
        return NO_GROUPS
    table = close_rows(tokens, np.array([tokens.a_ends[-1]]))
    pairs = table.column("pairs").combine_chunks().values.to_numpy()
    links = table.column("links").combine_chunks().values.to_numpy()
    return Closed((table.column("groups")[0].as_py(),), table.column("n_groups")[0].as_py(), pairs, links)


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), values)


def _large_pairs(tokens: Tokens, sizes: tuple[np.ndarray, np.ndarray], group: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids in one large group, and how often each occurs."""
    a0, b0 = sizes[0][:group].sum(), sizes[1][:group].sum()
    a, a_times = np.unique(tokens.a[a0 : a0 + sizes[0][group]], return_counts=True)
    b, b_times = np.unique(tokens.b[b0 : b0 + sizes[1][group]], return_counts=True)
    return (a[:, None] * np.int64(ID_LIMIT) + b).ravel(), (a_times[:, None] * b_times).ravel()


def close_rows(tokens: Tokens, row_ends: np.ndarray) -> pa.Table:
    """``groups`` as text, ``n_groups``, ``pairs`` and ``links`` of texts that lie one after the other.

    ``row_ends`` says where each text ends; texts without tokens end where the one before does.
    A group reads ``a1,a2|b1``; groups are joined by ``;``.
    """
    total = int(row_ends[-1]) + 1 if len(row_ends) else 1
    ends = np.zeros(total, np.int8)
    ends[tokens.a_ends] += 1
    ends[tokens.b_ends] += 1
    common = np.flatnonzero(ends == 2)
    sizes = tuple(np.diff(np.searchsorted(e, common, side="right"), prepend=0) for e in (tokens.a_ends, tokens.b_ends))
    per_row = np.diff(np.searchsorted(common, row_ends, side="right"), prepend=0)
    row = np.repeat(np.arange(len(row_ends)), per_row)

    names = [pc.binary_join(_lists(pa.array(ids).cast(pa.string()), s), ",") for ids, s in zip((tokens.a, tokens.b), sizes, strict=True)]
    groups = pc.binary_join(_lists(pc.binary_join_element_wise(*names, "|"), per_row), ";")

    # Each token of one side meets all tokens of the other side in its group.
    products = sizes[0] * sizes[1]
    large = np.flatnonzero(products > LARGE_GROUP)
    partners = np.where(products > LARGE_GROUP, 0, sizes[1])
    times = np.repeat(partners, sizes[0])
    first = np.repeat(np.cumsum(sizes[1]) - sizes[1], sizes[0])
    b_at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
    pairs = np.repeat(tokens.a, times) * np.int64(ID_LIMIT) + tokens.b[b_at]
    owner = np.repeat(np.repeat(row, sizes[0]), times)
    weight = np.ones(len(pairs), np.int64)
    for group in large.tolist():
        more, often = _large_pairs(tokens, sizes, group)
        pairs, weight = np.append(pairs, more), np.append(weight, often)
        owner = np.append(owner, np.full(len(more), row[group]))
    order = np.lexsort((pairs, owner))
    pairs, owner = pairs[order], owner[order]
    starts = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1]))[: len(pairs)])
    links = np.add.reduceat(weight[order], starts) if len(starts) else weight
    counts = np.bincount(owner[starts], minlength=len(row_ends))
    return pa.table([groups, per_row, _lists(pa.array(pairs[starts]), counts), _lists(pa.array(links), counts)], names=["groups", "n_groups", "pairs", "links"])
