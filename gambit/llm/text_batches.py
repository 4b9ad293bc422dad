"""Helpers for functions that work on Arrow batches of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes handled at once inside a task; bounds the memory of the arrays built from them.
SLICE_BYTES = 2 << 20

_trim = getattr(ctypes.pythonapi, "malloc_trim", None)


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark reuses its Python workers, and allocators keep what is freed. Without this, each
    worker holds the most that any earlier task took, beside what the executor needs next.
    """
    pa.default_memory_pool().release_unused()
    if _trim:  # only the GNU C library has it
        _trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row.

    Nulls in ``column`` become empty texts. Memory that the work on a slice has freed is released.
    """
    handled = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, pa.field(column, texts.type), texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            handled += int(ends[stop - 1] - before)
            if handled >= SLICE_BYTES // 2:
                release_memory()
                handled = 0
            start = stop
    release_memory()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: codes into the distinct words, row offsets, distinct words."""
    lists = pc.ascii_split_whitespace(texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    offsets = offsets - offsets[0]
    codes = coded.indices.to_numpy(zero_copy_only=False)
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if empty >= 0:
        keep = codes != empty
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        codes = codes[keep]
    return codes, offsets, coded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash for each word."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for w in words.to_pylist()), np.uint64, len(words))


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def gather_ragged(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[offsets[p]:offsets[p + 1]]`` for every pick; also the offsets of the result."""
    lengths = np.diff(offsets)[picks]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    index = np.arange(ends[-1]) + np.repeat(offsets[:-1][picks] - ends[:-1], lengths)
    return values[index], ends
