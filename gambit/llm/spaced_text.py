"""Encoding texts by the stretches between their spaces, each distinct stretch once.

A stretch begins at a space that has a solid character on both sides. Byte-level tokenizers
split there anyway, and piece tokenizers have no piece that reaches over such a place. So the
tokens of a text are those of its stretches, one after the other.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gambit.llm.text_batches import gather_ragged

_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
#: Stretches that a tokenizer gets as one text, and texts that it gets at once.
JOINED, TEXTS = 500, 40


def split_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Stretches]:
    """Codes into the distinct stretches, row offsets, and the stretches without their first space."""
    parts = pc.split_pattern(texts, " ")
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets, values = offsets - offsets[0], parts.values.slice(offsets[0], offsets[-1] - offsets[0])
    coded = values.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    found = coded.dictionary.to_pylist()
    # Beside a part that is empty or begins with white space, a space may belong to a longer token.
    unclear = np.fromiter((not w or w[0].isspace() for w in found), bool, len(found))[codes]
    unclear[offsets[:-1]] &= texts.is_valid().to_numpy(zero_copy_only=False) & (np.diff(offsets) > 1)
    rows = np.flatnonzero(np.add.reduceat(unclear.astype(np.int64), offsets[:-1]))
    if len(rows):
        known: dict[str, int] = {}
        split = np.split(codes, offsets[1:-1])
        for row in rows.tolist():
            pieces = _CUT.split(texts[row].as_py())
            split[row] = np.array([known.setdefault(p, len(known)) for p in pieces], np.int64) + len(found)
        found += known
        codes, offsets = np.concatenate(split), np.append(0, np.cumsum([len(s) for s in split]))
    return codes, offsets, Stretches(found)


class Stretches:
    """Distinct stretches, joined to longer texts for the tokenizer."""

    def __init__(self, found: list[str]) -> None:
        self.found = found
        # White space at an edge would join that of a neighbour, so such stretches stay alone.
        plain = np.fromiter((s != "" and s[-1] != " " and not s[0].isspace() for s in found), bool, len(found))
        joined = np.flatnonzero(plain)
        self.groups = [joined[k : k + JOINED] for k in range(0, len(joined), JOINED)] + list(np.flatnonzero(~plain)[:, None])
        self.texts = [" ".join([found[k] for k in g.tolist()]) for g in self.groups]
        self.sizes = pc.binary_length(pa.array(found, pa.string())).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        self.place = np.empty(len(found), np.int64)
        self.place[np.argsort(~plain, kind="stable")] = np.arange(len(found))


class Vocabulary:
    """A tokenizer that encodes texts with a space before them, and the bytes of each of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes]) -> None:
        self.encode, self.token_bytes = encode, token_bytes
        self.sizes = np.fromiter(map(len, token_bytes), np.int64, len(token_bytes))

    def tokens(self, stretches: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all stretches, the offsets of each one's ids, and whether their bytes give it back."""
        ids, counts, exact = [], [], np.ones(len(stretches.found), bool)
        for first in range(0, len(stretches.groups), TEXTS):
            texts = stretches.texts[first : first + TEXTS]
            for group, text, encoded in zip(stretches.groups[first : first + TEXTS], texts, self.encode(texts), strict=True):
                if self._spell(encoded) == b" " + text.encode():
                    # Tokens never reach over the start of a stretch, so their ends tell whose they are.
                    ids.append(np.array(encoded, np.int32))
                    ends = np.searchsorted(np.cumsum(self.sizes[ids[-1]]), np.cumsum(stretches.sizes[group]), side="right")
                    counts.append(np.diff(ends, prepend=0))
                    continue
                found = [stretches.found[k] for k in group.tolist()]
                alone = self.encode(found)
                counts.append(np.array([len(a) for a in alone], np.int64))
                ids += [np.array(a, np.int32) for a in alone]
                exact[group] = [self._spell(a) == b" " + s.encode() for a, s in zip(alone, found, strict=True)]
        ends = np.append(0, np.cumsum(np.concatenate(counts) if counts else [])).astype(np.int64)
        return *gather_ragged(np.concatenate([np.zeros(0, np.int32), *ids]), ends, stretches.place), exact

    def _spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        codes, offsets, found = split_texts(pa.array(texts, pa.string()))
        ids, ends, _ = self.tokens(found)
        ids, ends = gather_ragged(ids, ends, codes)
        return np.split(ids, ends[offsets[1:-1]])


@functools.lru_cache(maxsize=2)
def byte_vocabulary(definition: str) -> Vocabulary:
    """A byte-level tokenizer from its JSON; special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write a printable byte as the character of that code, and the
    # others, in order, as the characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"] for t in json.loads(definition)["added_tokens"]}
    token_bytes = [b""] * tokenizer.get_vocab_size()
    for token, rank in tokenizer.get_vocab().items():
        token_bytes[rank] = token.encode() if token in special else bytes(byte_of[c] for c in token)

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]

    return Vocabulary(encode, token_bytes)


@functools.lru_cache(maxsize=2)
def piece_vocabulary(model: bytes) -> Vocabulary:
    """A piece tokenizer from its model, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any(re.search("[^▁]▁", n) for n in names):
        raise ValueError("the tokenizer has pieces that reach over a space")
    token_bytes = [
        bytes([int(n[3:-1], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
    ]

    def encode(texts: list[str]) -> list[list[int]]:
        return pieces.encode(texts, num_threads=1)

    return Vocabulary(encode, token_bytes)


def read_file(path: str) -> bytes:
    return Path(path).read_bytes()
