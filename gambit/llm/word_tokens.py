"""Tokenizing texts whose tokenizer drops white space, each distinct word once."""

from __future__ import annotations

import functools
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gambit.llm.text_batches import gather_ragged, split_words

#: Words that the tokenizer gets as one text, and texts that it gets at once.
JOINED, TEXTS = 100, 200
#: Memory for words and their tokens, enough for about 800,000 of them.
REMEMBERED_BYTES = 32 << 20
#: A letter at the end. Those excepted become a letter and a mark when normalized.
LAST_LETTER = (
    r"[^\P{L}\x{130}\x{958}-\x{95f}\x{9dc}-\x{9df}\x{a33}-\x{a36}\x{a59}-\x{a5e}\x{b5c}\x{b5d}\x{f43}-\x{f69}\x{fb1d}-\x{fb4e}]$"
)


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
    return tokenizer


class _Spelling(dict):
    """How the tokenizer's model spells each character, for ``str.translate``."""

    def __init__(self, tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.split(chr(code)))
        return self[code]


def _is_plain(word: str) -> bool:
    """Whether a word is made of letters that the tokenizer neither changes nor parts."""
    return word.isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word)) and word == word.lower()


def _encode_plain(definition: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words of small letters, one after the other, and how many each word has.

    Such a word needs no normalizing and no splitting, which take longer than its merges.
    """
    tokenizer = _tokenizer(definition)
    spelling, merge = _Spelling(tokenizer), tokenizer.model.tokenize
    ids, counts = [], []
    for word in words:
        tokens = merge(word if word.isascii() else word.translate(spelling))
        ids.extend([t.id for t in tokens])
        counts.append(len(tokens))
    return np.array(ids, np.uint32), np.array(counts, np.int64)


def _encode_words(definition: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of any words, one after the other, and how many each word has."""
    ids, owners = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for first in range(0, len(words), JOINED * TEXTS):
        texts = [words[k : k + JOINED] for k in range(first, min(first + JOINED * TEXTS, len(words)), JOINED)]
        encodings = _tokenizer(definition).encode_batch([" ".join(t) for t in texts], add_special_tokens=False)
        for k, encoded in enumerate(encodings):
            starts = np.cumsum([0, *(len(w) + 1 for w in texts[k][:-1])])
            begins = np.array([a for a, _ in encoded.offsets], np.int64)
            ids.append(np.array(encoded.ids, np.uint32))
            owners.append(np.searchsorted(starts, begins, side="right") - 1 + first + k * JOINED)
    return np.concatenate(ids), np.bincount(np.concatenate(owners), minlength=len(words))


class WordTokenizer:
    """Tokenizes texts by their words, each of which is encoded once and remembered.

    ``definition`` is the JSON of a tokenizer that composes letters and marks (NFC), puts
    them in lower case, takes letters in a row as one unit, and ignores white space without
    ever joining what stands on its two sides. So a word has the same tokens wherever it
    occurs. Full stops and commas after a letter are split off, which leaves fewer distinct
    words.

    Most words of a text occurred in earlier ones, so keep one object for all texts of a task.
    Those of earlier texts are forgotten when new ones would bring them beyond ``remembered_bytes``.
    """

    def __init__(self, definition: str, remembered_bytes: int = REMEMBERED_BYTES):
        self.definition = definition
        self.remembered_bytes = remembered_bytes
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _find(self, words: pa.Array) -> np.ndarray:
        """The place of each word among the remembered ones, which hold them all afterwards."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        places = pc.index_in(distinct, self.words)
        new = distinct.filter(places.is_null())
        if self.words.nbytes + self.ids.nbytes + self.ends.nbytes + new.nbytes > self.remembered_bytes:
            self._forget()
            places, new = pc.index_in(distinct, self.words), distinct
        texts = new.to_numpy(zero_copy_only=False).tolist()
        plain = np.fromiter(map(_is_plain, texts), bool, len(texts))
        order = np.argsort(~plain, kind="stable")
        n_plain = int(plain.sum())
        texts = [texts[k] for k in order.tolist()]
        plain_ids, plain_counts = _encode_plain(self.definition, texts[:n_plain])
        other_ids, other_counts = _encode_words(self.definition, texts[n_plain:])
        missing = np.flatnonzero(places.is_null().to_numpy(zero_copy_only=False))
        places = pc.fill_null(places, 0).to_numpy().astype(np.int64)
        places[missing[order]] = len(self.words) + np.arange(len(order))
        self.words = pa.concat_arrays([self.words, new.take(pa.array(order))])
        self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum(np.concatenate([plain_counts, other_counts]))])
        self.ids = np.concatenate([self.ids, plain_ids, other_ids])
        return places[coded.indices.to_numpy()]

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and the offsets of each text's ids."""
        codes, offsets, words = split_words(texts)
        words = words.cast(pa.large_string())
        heads = pc.utf8_rtrim(words, ".,")
        heads = pc.if_else(pc.match_substring_regex(heads, LAST_LETTER), heads, words)
        has_tail = pc.not_equal(heads, words)
        tails = pc.replace_substring_regex(words.filter(has_tail), r"(?s)^.*[^.,]", "")
        heads = pc.if_else(pc.string_is_ascii(heads), pc.ascii_lower(heads), heads)
        found = self._find(pa.concat_arrays([heads, tails]))
        has_tail = has_tail.to_numpy(zero_copy_only=False)
        word_ends = np.concatenate([[0], np.cumsum(1 + has_tail)])
        parts = np.empty(len(found), np.int64)
        parts[word_ends[:-1]] = found[: len(words)]
        parts[word_ends[1:][has_tail] - 1] = found[len(words) :]
        ids, part_ends = gather_ragged(self.ids, self.ends, parts)
        ids, token_ends = gather_ragged(ids, part_ends[word_ends], codes)
        return ids, token_ends[offsets]
