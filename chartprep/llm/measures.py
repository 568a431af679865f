"""Vectorized word, line and character statistics for batches of texts.

Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are not counted.
"""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from chartprep.llm.batches import map_texts, utf8_bytes

REPEAT_WINDOW = 5

# Character classes to count.
_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_upper": string.ascii_uppercase,
    "n_lower": string.ascii_lowercase,
    "n_digits": string.digits,
    "n_stops": ".",
    "n_commas": ",;:",
    "n_exclaims": "!?",
}
MEASURES = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_echo_words",
    "n_short_words",
    *_CHARACTERS,
)
_RESULT = pa.struct([(name, pa.int64()) for name in MEASURES])
_IN_CLASS = np.array(
    [[chr(byte) in members for members in _CHARACTERS.values()] for byte in range(256)],
    np.int64,
)


def _factorize_pairs(group_ids: np.ndarray, item_ids: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct (group, item) pair, in order of first appearance."""
    return pd.factorize(group_ids << 32 | item_ids)[0]


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(text_indices: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams. N-grams are extended one word at a time, pruning unique ones at each step."""
    starts = np.flatnonzero(
        text_indices[REPEAT_WINDOW - 1 :] == text_indices[: 1 - REPEAT_WINDOW]
    )
    ngram_codes = word_codes[starts]
    for offset in range(REPEAT_WINDOW):
        if offset:
            ngram_codes = _factorize_pairs(ngram_codes, word_codes[starts + offset])
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    mask = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask


def _factorize_nonblank_parts(
    parts: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the non-blank parts, their source text indices, and codes that identify equal parts within a text."""
    flat_parts = parts.flatten()
    is_nonblank = pc.and_not(
        pc.greater(pc.binary_length(flat_parts), 0), pc.ascii_is_space(flat_parts)
    )
    flat_parts = flat_parts.filter(is_nonblank)
    text_indices = pc.list_parent_indices(parts).filter(is_nonblank).to_numpy()
    return (
        flat_parts,
        text_indices,
        _factorize_pairs(
            text_indices, flat_parts.dictionary_encode().indices.to_numpy()
        ),
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    words, word_text_indices, word_codes = _factorize_nonblank_parts(
        pc.ascii_split_whitespace(texts)
    )
    _, line_text_indices, line_codes = _factorize_nonblank_parts(
        pc.split_pattern(texts, "\n")
    )
    word_lengths = pc.utf8_length(words).to_numpy()
    data, offsets = utf8_bytes(texts)
    class_counts = np.array(
        [
            np.bincount(text_bytes, minlength=256) @ _IN_CLASS
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    counts = {
        "n_words": count_per_text(word_text_indices),
        "word_chars": count_per_text(word_text_indices, word_lengths),
        "n_lines": count_per_text(line_text_indices),
        "n_dup_lines": count_per_text(
            line_text_indices[~_is_first_occurrence(line_codes)]
        ),
        "n_repeat_words": count_per_text(
            word_text_indices[_in_repeated_window(word_text_indices, word_codes)]
        ),
        "n_distinct_words": count_per_text(
            word_text_indices[_is_first_occurrence(word_codes)]
        ),
        "n_echo_words": count_per_text(
            word_text_indices[1:][word_codes[1:] == word_codes[:-1]]
        ),
        "n_short_words": count_per_text(word_text_indices[word_lengths <= 3]),
        **dict(zip(_CHARACTERS, class_counts.T, strict=True)),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in MEASURES], fields=list(_RESULT)
    )


def text_measures(text_col: Column) -> Column:
    """Compute a struct of ``MEASURES`` from a non-null text column.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts duplicates of earlier lines, ``n_repeat_words``
    counts words in repeated 5-grams, ``n_echo_words`` counts words equal to the previous word, and ``n_short_words``
    counts words of at most three code points.
    """
    return map_texts(_measure_batch, _RESULT, text_col)
