"""Encode full texts as token ids using a tokenizer file in the ``tokenizers`` library format."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from itertools import chain, pairwise, repeat
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from yearbook.functions.batches import values
from yearbook.llm.arrays import to_binary_array

_WORD_CACHE_SIZE = 400_000
_WORD_BATCH_SIZE = 64
_BYTE_LEVEL_CONFIG = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
_SENTENCE_ENDS = (".", "!", "?", "。")

# Control characters, space, and the UTF-8 lead bytes of all other whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"
_SPACE = b" \t\n\r"
_ALPHANUMERIC = (ascii_letters + digits).encode()
# An apostrophe may begin a contraction, which the pre-tokenizer regex treats as a word.
_PUNCTUATION = punctuation.replace("'", "").encode()


class Encoder:
    """Encode UTF-8 texts as token ids packed as ``dtype``, without adding special tokens.

    A byte-level tokenizer never merges across pre-tokenizer boundaries. For these tokenizers, texts
    are split at positions guaranteed to be boundaries, and each distinct word is encoded once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.min_scalar_type(self.tokenizer.get_vocab_size())
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._by_word = _splits_at_words(self.tokenizer) and b" " not in b"".join(
            self._added
        )
        vocab = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in vocab])
        self._cached_ids = pa.array([], pa.large_binary())
        self._cached_at: dict[bytes, int] = {}

    def encode(self, column: pa.Array) -> list[bytes]:
        texts = values(column)
        needs_fallback = [
            not self._by_word or any(map(text.__contains__, self._added))
            for text in texts
        ]
        encoded = self._by_words(np.where(needs_fallback, b"", texts))
        for row in np.flatnonzero(needs_fallback):
            encoded[row] = self._ids([texts[row].decode(errors="replace")]).tobytes()
        return encoded

    def sentence_marks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks of the token ids that end a line, end a sentence, and start with a space."""
        ids = [[token_id] for token_id in range(self.tokenizer.get_vocab_size())]
        texts = self.tokenizer.decode_batch(ids)
        return (
            np.array([text.endswith("\n") for text in texts]),
            np.array([text.rstrip("\"')]").endswith(_SENTENCE_ENDS) for text in texts]),
            np.array([text.startswith(" ") or not self._by_word for text in texts]),
        )

    def _by_words(self, texts: Sequence[bytes]) -> list[bytes]:
        joined, text_offsets = _concat_with_offsets(texts)
        word_offsets = _word_boundaries(joined, text_offsets)
        words = to_binary_array(joined, word_offsets).dictionary_encode()
        _, id_offsets, data = (
            self._cached(values(words.dictionary)).take(words.indices).buffers()
        )
        output_offsets = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return [
            data[start:end].to_pybytes()
            for start, end in pairwise(output_offsets.tolist())
        ]

    def _cached(self, words: np.ndarray) -> pa.Array:
        """Look up or encode distinct words. The first seen, usually the frequent ones, are cached."""
        indices = np.fromiter(
            map(self._cached_at.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._cached_ids) + np.arange(len(misses))
        all_ids = pa.concat_arrays([self._cached_ids, self._encoded(words[misses])])
        if len(all_ids) <= _WORD_CACHE_SIZE:
            self._cached_ids = all_ids
            self._cached_at.update(
                zip(words[misses], indices[misses].tolist(), strict=True)
            )
        return all_ids.take(indices)

    def _encoded(self, words: Sequence[bytes]) -> pa.Array:
        """Encode each word. Words with one leading space are batched, then split by byte length."""
        joined, offsets = _concat_with_offsets(
            [word.decode(errors="replace").encode() for word in words]
        )
        joinable = (
            _byte_membership_mask(joined + b"..", b" ")[:-1]
            & ~_byte_membership_mask(joined + b"  ", _WHITESPACE_LEAD_BYTES)[1:]
        )
        is_batch_start = np.append(
            ~joinable[offsets[:-1]] | (np.diff(offsets) == 1), True
        )
        is_batch_start[::_WORD_BATCH_SIZE] = True
        ids = self._ids(
            [
                joined[start:end].decode()
                for start, end in pairwise(offsets[is_batch_start].tolist())
            ]
        )
        token_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), offsets, "right"
        )
        return to_binary_array(ids.tobytes(), token_offsets * self.dtype.itemsize)

    def _ids(self, texts: list[str]) -> np.ndarray:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (
            encode(texts[start : start + 256]) for start in range(0, len(texts), 256)
        )
        id_lists = (encoding.ids for encoding in chain.from_iterable(batches))
        return np.fromiter(chain.from_iterable(id_lists), self.dtype)


def _concat_with_offsets(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    return b"".join(texts), np.cumsum([0, *map(len, texts)])


def _byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    has_all_bytes = None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    return has_all_bytes and _BYTE_LEVEL_CONFIG.items() <= pre_tokenizer_config.items()


def _word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the positions where the byte-level regex always splits.

    It splits before the last whitespace character preceding a word, and also after it unless it is
    a space. It also splits between an alphanumeric character and a punctuation mark.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    before_word = (
        _byte_membership_mask(data, _SPACE)[:-1]
        & ~_byte_membership_mask(data, _WHITESPACE_LEAD_BYTES)[1:]
        & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= before_word
    is_boundary[1:-1] |= before_word & ~_byte_membership_mask(data, b" ")[:-1]
    is_boundary[1:-1] |= (
        _byte_membership_mask(data, _ALPHANUMERIC)[:-1]
        & _byte_membership_mask(data, _PUNCTUATION)[1:]
    )
    return np.flatnonzero(is_boundary)
