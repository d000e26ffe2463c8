"""Hashing, encoding and tokenization of text columns. Null text is treated as empty."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from patronage.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def digest(value: Column) -> Column:
    """Return a 16-byte hash of a text, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offset of each text within them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_characters(
    texts: pa.Array, encoder: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 16-bit code per character and the text offsets. ``encoder`` is called once per distinct character."""
    code_points = np.frombuffer(
        str(to_utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    frequencies = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(frequencies)
    lookup = np.zeros(len(frequencies), np.uint16)
    lookup[distinct_code_points] = [
        encoder(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup[code_points], lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The lowercased words of a batch of texts, dictionary-encoded against a per-batch ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.indices.to_numpy()[is_word], offsets, encoded.dictionary)

    def ngrams(
        self, size: int, portable: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each n-gram of ``size`` words, and the text offsets.

        A shorter text yields a single n-gram of all its words, or none if it has no words. Only ``portable`` hashes,
        which are more expensive to compute, are comparable across batches.
        """
        if portable:
            word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            hashes = np.fromiter(
                map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
            )
        else:
            hashes = mix64(np.arange(len(self.vocabulary)))
        lengths = np.diff(self.offsets)
        starts = lengths_to_offsets(np.maximum(lengths, size))
        padded = np.zeros(starts[-1] + size, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = hashes[self.codes]
        combined = padded[:-size]
        for shift in range(1, size):
            combined = combined * GOLDEN_RATIO_64 + padded[shift : shift - size]
        ngram_counts = np.maximum(lengths - size + 1, lengths > 0)
        return mix64(
            combined[concat_ranges(starts[:-1], ngram_counts)]
        ), lengths_to_offsets(ngram_counts)
