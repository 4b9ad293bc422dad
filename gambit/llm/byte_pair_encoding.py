"""Byte-level BPE encoding and decoding of documents by corpus-level merge replay."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from gambit.llm.merge_replay import MergeTable, parse_ranks, replay
from gambit.llm.text_batches import gather_ragged, text_slices

#: How texts are split before encoding: contractions, words with the space before them, numbers,
#: other signs, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Text bytes encoded at once; their distinct words are the corpus of one replay.
REPLAY_BYTES = 4 << 20


@functools.lru_cache(maxsize=2)
def _merge_table(ranks: str) -> MergeTable:
    return MergeTable(parse_ranks(ranks))


def _chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Codes into distinct chunks of text that split alike wherever they stand, row offsets, chunks.

    A text is cut before each space that a solid character follows: the split pattern never
    joins what is on both sides of such a cut. Texts with other white space after a space,
    which are rare, are split right away.
    """
    parts = pc.split_pattern(texts, " ")
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets, values = offsets - offsets[0], parts.values.slice(offsets[0], offsets[-1] - offsets[0])
    coded = values.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    words = coded.dictionary.to_pylist()
    is_first = np.zeros(len(codes), bool)
    is_first[offsets[:-1]] = True
    open_start = np.fromiter((not w or w[0].isspace() for w in words), bool, len(words))
    uneven = np.add.reduceat((open_start[codes] & ~is_first).astype(np.int64), offsets[:-1]) > 0
    chunks = [*words, *(" " + w for w in words)]
    codes = codes + np.where(is_first, 0, len(words))
    if uneven.any():
        known: dict[str, int] = {}
        rows = np.split(codes, offsets[1:-1])
        for row in np.flatnonzero(uneven):
            pieces = regex.findall(SPLIT_PATTERN, texts[int(row)].as_py())
            rows[row] = np.array([known.setdefault(p, len(known)) for p in pieces], np.int64) + len(chunks)
        chunks += known
        codes, offsets = np.concatenate(rows), np.append(0, np.cumsum([len(r) for r in rows]))
    used, codes = np.unique(codes, return_inverse=True)
    return codes, offsets, [chunks[u] for u in used.tolist()]


def _encode(table: MergeTable, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and the offsets of each text's ids."""
    codes, offsets, chunks = _chunks(texts)
    split = regex.compile(SPLIT_PATTERN).findall
    known: dict[str, int] = {}
    pieces, counts = [], []
    for chunk in chunks:
        found = split(chunk)
        counts.append(len(found))
        pieces.extend([known.setdefault(piece, len(known)) for piece in found])
    ids, ends = replay(table, [piece.encode() for piece in known])
    ids, piece_ends = gather_ragged(ids.astype("<u4"), ends, np.array(pieces, np.int64))
    ids, chunk_ends = gather_ragged(ids, piece_ends[np.append(0, np.cumsum(counts, dtype=np.int64))], codes)
    return ids, chunk_ends[offsets]


def _tokens(table: MergeTable, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids, offsets = _encode(table, batch.column("text"))
    tokens = [ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens, pa.binary())], ["doc_id", "ids"])


def _decoded(table: MergeTable, batch: pa.RecordBatch) -> pa.RecordBatch:
    token = table.bytes_of.__getitem__
    texts = [b"".join(map(token, np.frombuffer(i or b"", "<u4").tolist())) for i in batch.column("ids").to_pylist()]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])


def encode_documents(docs: DataFrame, ranks_file: str, decode: bool = False) -> DataFrame:
    """``(doc_id, ids)`` for each document; ids as little-endian unsigned 32-bit integers.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; ``ranks_file`` has a line
    ``<base64 token> <rank>`` for each token. Ids equal those of encoding each match of the
    split pattern alone, without special tokens. With ``decode`` the bytes that the ids stand
    for follow as ``decoded``, so that an encoding can be checked in one pass over the texts.

    Distinct words of many documents are encoded together, by replaying the merges in rank
    order over an inverted index of token pairs, and documents are then put together from them.
    Null and empty texts have no ids. Each row is encoded for itself, so repeated rows and
    doc_ids, and missing ones, stay as they are.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_text(encoding="ascii"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _merge_table(ranks.value)
        for batch in text_slices(batches, limit=REPLAY_BYTES):
            encoded = _tokens(table, batch)
            yield _decoded(table, encoded) if decode else encoded

    schema = "doc_id long, ids binary" + (", decoded binary" if decode else "")
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the bytes that the ids of each document stand for.

    ``encoded`` has the columns of ``encode_documents``. Null ids give no bytes.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_file).read_text(encoding="ascii"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _decoded(_merge_table(ranks.value), batch)

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
