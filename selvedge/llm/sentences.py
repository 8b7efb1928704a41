"""Split a batch of texts into sentences of normalised words, undoing simple word obfuscation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, regexp_replace

from selvedge.llm.batches import concatenated_ranges, cumulative_offsets

# Longer words and sentences are split into chunks to bound their cost and keep them from outweighing the others.
_MAX_WORD_LETTERS = 32
_MAX_SENTENCE_TOKENS = 48


def collapse_spaced_letters(text: Column) -> Column:
    """Rejoin words that are s p e l l e d out, returning valid UTF-8. Null becomes an empty string."""
    letter_gap_pattern = r" (?=\p{L}(?!\p{L}))(?<=(?<!\p{L})\p{L} )"
    return regexp_replace(
        make_valid_utf8(coalesce(text, lit(""))), letter_gap_pattern, ""
    )


@dataclass(frozen=True)
class Sentences:
    """Sentences represented as sets of words. A word is a lower-cased token with non-letter characters removed."""

    vocabulary: list[str]
    # Parallel arrays with one entry per distinct (sentence, word) pair, sorted by sentence.
    word: np.ndarray
    sentence: np.ndarray
    # Index of each sentence's source text.
    text: np.ndarray
    # All word ids in text order, with the sentence id packed into the upper 32 bits.
    running: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        tokens = pc.ascii_split_whitespace(pc.replace_substring(texts, "\n", ". "))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_ids = tokens.value_parent_indices().to_numpy()
        is_end = pc.match_substring_regex(encoded.dictionary, r"[.!?]\PL*$").to_numpy(
            zero_copy_only=False
        )[codes]
        is_start = np.roll(is_end, 1) | (np.diff(text_ids, prepend=-1) > 0)
        positions = np.arange(len(codes))
        is_start = (
            positions - np.maximum.accumulate(positions * is_start)
        ) % _MAX_SENTENCE_TOKENS == 0

        normalised = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+", ""
        )
        delimited = pc.replace_substring_regex(
            normalised, f"(.{{{_MAX_WORD_LETTERS}}})", r"\1 "
        )
        chunks = pc.split_pattern(delimited, " ")
        words = chunks.flatten().dictionary_encode()
        counts = chunks.value_lengths().to_numpy()
        word_ids = words.indices.to_numpy()[
            concatenated_ranges(cumulative_offsets(counts)[codes], counts[codes])
        ]
        packed_ids = np.repeat(np.cumsum(is_start) - 1, counts[codes]) << 32 | word_ids
        pairs = np.sort(packed_ids)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            vocabulary, pairs & 0xFFFFFFFF, pairs >> 32, text_ids[is_start], packed_ids
        )

    def neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word id, second word id and sentence id of every bigram."""
        is_nonempty = np.fromiter(
            map(bool, self.vocabulary), bool, len(self.vocabulary)
        )
        packed_ids = self.running[is_nonempty[self.running & 0xFFFFFFFF]]
        word_ids = packed_ids & 0xFFFFFFFF
        sentence_ids = packed_ids >> 32
        bigram_starts = np.flatnonzero(np.diff(sentence_ids) == 0)
        return (
            word_ids[bigram_starts],
            word_ids[bigram_starts + 1],
            sentence_ids[bigram_starts],
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the distinct words of each sentence."""
        return np.bincount(
            self.sentence, word_values[self.word], minlength=len(self.text)
        )
