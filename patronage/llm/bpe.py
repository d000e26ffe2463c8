"""Encode text to token ids and decode it, using a byte-level BPE tokenizer in the ``tokenizers`` JSON format.

Each task splits a few megabytes of text into chunks at whitespace and punctuation and deduplicates them. Uncached
chunks are pre-tokenized into words, which ``merges`` encodes in a single traversal of their trie. Vectorized
operations then assemble the ids of each document. There is no shuffle, and only the tokenizer is broadcast.

The ``tokenizers`` library is used only for normalization and pre-tokenization, so that rare characters are handled
with the same Unicode tables as in the model's own tooling.
"""

from __future__ import annotations

import json
import re
import struct
from pathlib import Path
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from patronage.llm.arrays import lengths_to_offsets, to_list_array
from patronage.llm.batches import Columns, with_arrow_columns
from patronage.llm.merges import MergeTable
from patronage.llm.texts import to_utf8_bytes

_TEXT_BATCH_BYTES = 1 << 22
_CHUNK_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_OVERHEAD = 140
# Byte-level tokenizers map these bytes to themselves and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES}
_CHAR_TO_BYTE.update(
    (chr(256 + i), byte)
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
)
# Code point offset added to the last symbol of a word if the tokenizer uses an end-of-word suffix.
_END_OF_WORD = 512
_BEFORE, _BETWEEN = 1, 2
_BYTE_SYMBOLS = "".join(sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get))
# The split pattern of word-level tokenizers, and the UTF-8 lead bytes of non-ASCII whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Runs of lowercase Latin letters, which no supported tokenizer normalizes or splits.
_PLAIN_WORD = re.compile(rb" ?(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])++")


class BpeCodec:
    """A BPE tokenizer loaded from a JSON file. It does not add special tokens, truncate or pad."""

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix")
        symbol_ids = {symbol: vocabulary[symbol] for symbol in _CHAR_TO_BYTE}
        if suffix:
            symbol_ids.update(
                (chr(ord(symbol) + _END_OF_WORD), vocabulary[symbol + suffix])
                for symbol in _CHAR_TO_BYTE
            )
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._merges = MergeTable(
            symbol_ids,
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merge_pairs],
        )
        self._final = _END_OF_WORD if suffix else 0

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._at_added = re.compile(f"({added_token_pattern or '(?!)'})")
        pre_tokenizer_spec = {
            **spec,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(pre_tokenizer_spec))
        self._dropped = (
            b"" if self._splitter.pre_tokenizer.pre_tokenize_str(" ") else b" "
        )
        self._cuts = _build_boundary_table("".join(self._added))

        self._as_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in {**vocabulary, **self._added}.items()
        }
        self._spellings = pa.array(
            [
                self._spell(id_to_token.get(token_id))
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with the offsets of each text."""
        data, offsets = to_utf8_bytes(texts)
        boundary_types = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        # Ignore byte pairs that span two texts: one text must not affect the word boundaries of the previous one.
        boundary_types[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
        is_chunk_start = np.zeros(len(data) + 1, bool)
        is_chunk_start[: len(boundary_types)] = boundary_types == _BEFORE
        is_chunk_start[1 : len(boundary_types) + 1] |= boundary_types == _BETWEEN
        is_chunk_start[offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = pa.array(
            self._encode_chunks(
                chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            pa.binary(),
        )
        packed_ids, packed_offsets = to_utf8_bytes(encoded.take(chunks.indices))
        return (
            packed_ids.view("<i4"),
            packed_offsets[np.searchsorted(chunk_offsets, offsets)] // 4,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping nulls and out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if token_bytes.null_count:
            token_bytes, offsets = (
                token_bytes.drop_null(),
                lengths_to_offsets(token_bytes.is_valid().to_numpy(False))[offsets],
            )
        joined = pc.binary_join(
            to_list_array(token_bytes, offsets), b"" if self._as_bytes else b" "
        )
        if self._as_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())

    def _spell(self, token: str | None) -> bytes | None:
        if token is not None and self._as_bytes and _CHAR_TO_BYTE.keys() >= set(token):
            return bytes(_CHAR_TO_BYTE[symbol] for symbol in token)
        return token and token.encode()

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Encode distinct chunks to packed ids. Each worker caches the first chunks it sees, covering the frequent ones."""
        packed_ids = list(map(self._known.get, chunks))
        cache_misses = {
            i: self._words(chunks[i]) for i, ids in enumerate(packed_ids) if ids is None
        }
        words = {
            word
            for words in cache_misses.values()
            for word in words
            if isinstance(word, str)
        }
        ids_by_word = {
            word: struct.pack(f"<{len(ids)}I", *ids)
            for word, ids in self._merges.encode(words)
        }
        ids_by_word.update(
            (token_id, struct.pack("<I", token_id)) for token_id in self._added.values()
        )
        for i, words in cache_misses.items():
            packed_ids[i] = b"".join(map(ids_by_word.get, words))
            if self._known_bytes < _CHUNK_CACHE_BYTES:
                self._known[chunks[i]] = packed_ids[i]
                self._known_bytes += (
                    _CACHE_ENTRY_OVERHEAD + len(chunks[i]) + len(packed_ids[i])
                )
        return packed_ids

    def _words(self, chunk: bytes) -> list[str | int]:
        """Pre-tokenize a chunk into words (as symbol strings), interleaved with the ids of any added tokens."""
        if _PLAIN_WORD.fullmatch(chunk):
            return [
                self._ended(
                    chunk.removeprefix(self._dropped)
                    .decode("latin-1")
                    .translate(_BYTE_SYMBOLS)
                )
            ]
        words: list[str | int] = []
        normalizer = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        for part in self._at_added.split(chunk.decode()):
            if part in self._added:
                words.append(self._added[part])
            else:
                pre_tokens = pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(part) if normalizer else part
                )
                words += [self._ended(word) for word, _ in pre_tokens]
        return words

    def _ended(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._final)


def encode(documents: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add ``token_ids`` for the full ``text`` of each row, encoded independently. Null or empty text yields no tokens."""
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> Columns:
        return [to_list_array(*broadcast_codec.value.encode(texts))]

    return with_arrow_columns(
        documents, ["text"], encode_batch, "token_ids array<int>", _TEXT_BATCH_BYTES
    )


def decode(df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add ``decoded``, the text of each row's ``token_ids`` including special tokens. Null decodes to an empty string.

    If the tokenizer has no decoder, tokens are joined with spaces.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    return with_arrow_columns(
        df,
        ["token_ids"],
        lambda ids: [broadcast_codec.value.decode(ids)],
        "decoded string",
    )


def encode_and_decode(documents: DataFrame, codec: BpeCodec) -> DataFrame:
    """Encode and decode in one pass, adding ``packed_ids`` (little-endian 32-bit integers) and ``decoded``."""
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids, offsets = broadcast_codec.value.encode(texts)
        packed_ids = pa.Array.from_buffers(
            pa.large_binary(),
            len(texts),
            [None, *map(pa.py_buffer, (4 * offsets, ids))],
        )
        return packed_ids, broadcast_codec.value.decode(to_list_array(ids, offsets))

    return with_arrow_columns(
        documents,
        ["text"],
        round_trip_batch,
        "packed_ids binary, decoded string",
        _TEXT_BATCH_BYTES,
    )


def _build_boundary_table(added_token_chars: str) -> np.ndarray:
    """Build a lookup table of byte pairs that marks guaranteed word boundaries before or between the two bytes."""
    table = np.zeros((256, 256), np.uint8)
    table[
        np.ix_(
            list(whitespace.encode()),
            np.setdiff1d(np.arange(0x21, 0x100), _WHITESPACE_LEAD_BYTES),
        )
    ] = _BEFORE
    table[
        np.ix_(
            list(ascii_letters.encode()),
            [ord(char) for char in punctuation if char not in added_token_chars],
        )
    ] = _BETWEEN
    return table.ravel()


def _validate_tokenizer_spec(spec: dict) -> None:
    """Raise ``ValueError`` if chunks cannot be encoded independently or the model uses more than plain BPE merges."""

    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return component.get(steps_key, [component]) if component else []

    model = spec["model"]
    pre_tokenizers = get_steps(spec["pre_tokenizer"], "pretokenizers")
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(spec["normalizer"]),
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_model_options)
        and any(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers
        )
        and any(
            step.get("use_regex") or step.get("pattern") == {"Regex": _WORD_PATTERN}
            for step in pre_tokenizers
        )
        and {step["type"] for step in get_steps(spec["normalizer"], "normalizers")}
        <= {"NFC", "Replace", "Lowercase"}
        and {step["type"] for step in get_steps(spec["decoder"], "decoders")}
        <= {"ByteLevel"}
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
        and not any(
            set(token["content"]) & set(whitespace) for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE tokenizers that split words at white space are supported"
        )
