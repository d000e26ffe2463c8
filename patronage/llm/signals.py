"""Text quality features that distinguish prose from menus, spam and noise in any language with delimited words."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.arrays import get_parent_indices, segment_sum
from patronage.llm.batches import find_run_offsets
from patronage.llm.texts import TokenizedTexts, encode_characters

_CHAR_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "stop",
    "comma",
    "emphasis",
    "punctuation",
    "symbol",
    "control",
)
_CLASS_BY_CHARACTER = {
    "\n": "line_break",
    ".": "stop",
    "。": "stop",
    ",": "comma",
    "，": "comma",
    "!": "emphasis",
    "?": "emphasis",
}
_CLASS_BY_UNICODE_CATEGORY = {
    "L": "lower",
    "M": "lower",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
_RATIO_FEATURES = (
    *_CHAR_CLASSES,
    "unfinished_lines",
    "short_words",
    "long_words",
    "letterless_words",
    "decorated_words",
    "stuttered_words",
    "top_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
)
FEATURE_NAMES = (*_RATIO_FEATURES, "log_words", "log_word_length", "log_line_length")


def measure(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` per full text. Ratios are square-rooted to spread out small values."""
    char_classes, offsets = encode_characters(texts, _classify_character)
    class_counts = np.bincount(
        get_parent_indices(offsets) * len(_CHAR_CLASSES) + char_classes,
        minlength=len(texts) * len(_CHAR_CLASSES),
    )
    class_counts = class_counts.reshape(-1, len(_CHAR_CLASSES))
    num_chars = np.maximum(np.diff(offsets), 1)
    num_lines = class_counts[:, _CHAR_CLASSES.index("line_break")] + 1
    num_terminated_lines = pc.count_substring(
        pc.binary_join_element_wise(texts.fill_null(""), "", "\n"), ".\n"
    ).to_numpy()

    words = TokenizedTexts.of(texts)
    text_indices = get_parent_indices(words.offsets)
    num_words = np.maximum(np.diff(words.offsets), 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()

    def mean_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return segment_sum(vocab_values[words.codes], words.offsets) / num_words

    def match_vocabulary(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )

    is_consecutive_repeat = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    num_repeats, max_repeats = _repeats(words.codes, words.offsets)
    ratios = [
        *(class_counts.T / num_chars),
        1 - num_terminated_lines / num_lines,
        mean_per_text((word_lengths <= 3) & match_vocabulary(r"\pL")),
        mean_per_text(word_lengths > 20),
        mean_per_text(~match_vocabulary(r"\pL")),
        mean_per_text(match_vocabulary(r"[^\pL\pM\pN]{2}")),
        np.bincount(text_indices[1:][is_consecutive_repeat], minlength=len(texts))
        / num_words,
        max_repeats / num_words,
        num_repeats / num_words,
        *(_repeats(*words.ngrams(ngram_size))[0] / num_words for ngram_size in (2, 8)),
    ]
    return np.column_stack(
        [
            *np.sqrt(ratios),
            np.log(num_words),
            np.log1p(mean_per_text(word_lengths)),
            np.log1p(num_words / num_lines),
        ]
    )


def _classify_character(character: str) -> int:
    category_class = _CLASS_BY_UNICODE_CATEGORY.get(
        unicodedata.category(character)[0], "control"
    )
    default_class = (
        "space"
        if character.isspace()
        else "upper" if character.isupper() else category_class
    )
    return _CHAR_CLASSES.index(_CLASS_BY_CHARACTER.get(character, default_class))


def _repeats(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's duplicate values, in total and for its most frequent value, excluding first occurrences."""
    keys = np.sort(
        get_parent_indices(offsets) << 40 | values.astype(np.int64) & (1 << 40) - 1
    )
    run_offsets = find_run_offsets(keys)
    text_indices = keys[run_offsets[:-1]] >> 40
    repeat_counts = np.diff(run_offsets) - 1
    max_repeats = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_repeats, text_indices, repeat_counts)
    return np.bincount(text_indices, repeat_counts, len(max_repeats)), max_repeats
