"""Encode texts with a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from selvedge.llm.batches import slice_by_bytes, concatenated_ranges, cumulative_offsets

_BYTES_PER_BATCH = 32 << 20
_WORDS_PER_CALL = 256
# Lookup table of UTF-8 lead bytes that cannot start a whitespace character. Non-ASCII whitespace starts with
# C2, E1, E2 or E3.
_IS_VISIBLE_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_PERIOD_OR_COMMA = np.array([byte in b".," for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class TextEncoder:
    """Produces the same token ids as running the tokenizer on the full text, without adding special tokens.

    Plain byte-level BPE always starts a new token at the space before a word. With such a tokenizer, each distinct
    word in a batch is encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._by_word = _splits_before_words(self._tokenizer, vocabulary)
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Texts must be non-null, valid UTF-8."""
        if not self._by_word:
            yield from (self._ids(text.as_py()) for text in texts)
            return
        for batch_slice in slice_by_bytes(texts, _BYTES_PER_BATCH):
            words, text_offsets = _pretokenise(texts[batch_slice])
            encoded = words.dictionary_encode()
            ids, starts, counts = self._encode_distinct(encoded.dictionary)
            codes = encoded.indices.to_numpy()
            for start, end in pairwise(text_offsets.tolist()):
                yield ids[
                    concatenated_ranges(
                        starts[codes[start:end]], counts[codes[start:end]]
                    )
                ]

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all words, with each word's start offset and token count."""
        data, offsets = _bytes_and_offsets(words)
        # Encode words in chunks. A text's first word has no leading space, so it must start a new chunk. A text's
        # last word may have trailing whitespace, so only a space-prefixed word can follow it in the same chunk.
        is_chunk_start = ~np.isin(offsets[:-1], _spaces_before_words(data)) | (
            np.diff(offsets) == 1
        )
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = pairwise([*offsets[:-1][is_chunk_start].tolist(), len(data)])
        ids = np.concatenate(
            [
                self._ids(""),
                *(
                    self._ids(data[start:end].tobytes().decode())
                    for start, end in chunks
                ),
            ]
        )
        token_offsets = np.searchsorted(
            cumulative_offsets(self._token_bytes[ids]), offsets
        )
        return ids, token_offsets[:-1], np.diff(token_offsets)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


def _splits_before_words(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if not (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
    ):
        return False
    modifies_input = (
        tokenizer.normalizer
        or tokenizer.truncation
        or tokenizer.padding
        or pre_tokenizer.add_prefix_space
    )
    has_affixes = model.continuing_subword_prefix or model.end_of_word_suffix
    added_tokens_in_words = all(
        re.fullmatch(r"[^\s.,]+", token.content)
        and token.content.isascii()
        and not (token.lstrip or token.rstrip)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_all_bytes = vocabulary.keys() >= set(pre_tokenizer.alphabet())
    return (
        pre_tokenizer.use_regex
        and has_all_bytes
        and added_tokens_in_words
        and not (modifies_input or has_affixes)
    )


def _pretokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens, typically a space followed by a word.

    Also returns the offset of each text's first pre-token, followed by the total count.
    """
    data, offsets = _bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = _spaces_before_words(data)
    # A period or comma after a letter also starts a token, and splitting it off leaves fewer distinct words.
    word_ends = spaces[spaces > 1] - 1
    word_ends = word_ends[_IS_PERIOD_OR_COMMA[data[word_ends]]]
    is_boundary[spaces] = is_boundary[offsets] = is_boundary[
        word_ends[_IS_LETTER[data[word_ends - 1]]]
    ] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return words, np.searchsorted(bounds, offsets)


def _spaces_before_words(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[:-1] == 0x20)
    return spaces[_IS_VISIBLE_START_BYTE[data[1:][spaces]]]


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
