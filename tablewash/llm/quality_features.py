"""Feature extraction for the quality classifier's two document views: content and metadata."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log2, pmod, rint, signum, xxhash64
from pyspark.sql.types import NumericType

from tablewash.frames import get_fields
from tablewash.functions.sql import quote
from tablewash.llm.execution import map_texts
from tablewash.llm.text import (
    CAPITAL,
    DIGIT,
    OTHER,
    Characters,
    get_bytes_and_offsets,
    count_distinct_pairs,
    bytes_to_arrow_array,
    offsets_to_segment_ids,
)

_N_MEASURES = 10
_WORD_BUCKETS = 32
_METADATA_BUCKETS = 128
# Each metric is encoded piecewise-linearly between these knots, so a linear model can fit nonlinear effects.
_KNOTS = np.array([0, 0.01, 0.03, 0.08, 0.15, 0.3, 0.5, 0.75, 1])
_PROSE_MARKS = [ord(mark) for mark in ".,;:?'\"()-’“”"]


def content_view(text: Column | str) -> Column:
    """Encode the full text as a compact binary vector of style metrics and hashed word frequencies."""
    return map_texts(text, _extract_content_features, "binary")


def content_matrix(vectors: pa.Array) -> np.ndarray:
    """Expand binary content vectors into the content model's feature matrix."""
    values = (
        get_bytes_and_offsets(vectors)[0]
        .view("<f2")
        .reshape(-1, _N_MEASURES + _WORD_BUCKETS)
        .astype(float)
    )
    ramps = ((values[:, :_N_MEASURES, None] - _KNOTS[:-1]) / np.diff(_KNOTS)).clip(0, 1)
    return np.hstack(
        [
            ramps.reshape(-1, _N_MEASURES * (len(_KNOTS) - 1)),
            np.sqrt(values[:, _N_MEASURES:]),
        ]
    )


def metadata_view(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each metadata value to a bucket. Numbers are log-binned (two bins per doubling); null is its own category."""
    buckets = []
    for field in get_fields(docs, columns):
        value = col(quote(field.name))
        if isinstance(field.dataType, NumericType):
            value = rint(2 * signum(value) * log2(F.abs(value.cast("double")) + 1))
        buckets.append(
            pmod(
                xxhash64(lit(field.name), value.cast("string")), lit(_METADATA_BUCKETS)
            )
        )
    return array(*buckets).cast("array<int>")


def metadata_matrix(buckets: pa.Array) -> np.ndarray:
    """Multi-hot encode hash buckets into the metadata model's feature matrix."""
    matrix = np.zeros((len(buckets), _METADATA_BUCKETS))
    matrix[buckets.value_parent_indices().to_numpy(), buckets.flatten().to_numpy()] = 1
    return matrix


def _extract_content_features(texts: pa.Array) -> pa.Array:
    characters = Characters(texts)
    words = characters.words()
    n_texts = len(texts)
    n_characters = np.diff(characters.offsets)
    n_words = np.diff(words.offsets)
    word_text_ids = offsets_to_segment_ids(words.offsets)
    hashes = words.hashes()
    lengths = words.ends - words.starts

    def compute_char_fraction(positions: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(positions, characters.offsets)
        ) / n_characters.clip(1)

    def compute_word_fraction(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=n_texts) / n_words.clip(1)

    symbol_positions = np.flatnonzero(characters.kinds == OTHER)
    is_prose = np.isin(characters.points[symbol_positions], _PROSE_MARKS)
    bigram_starts = np.flatnonzero(word_text_ids[1:] == word_text_ids[:-1])
    bigram_hashes = (
        hashes[bigram_starts] * np.uint64(31) + hashes[bigram_starts + 1]
    ) >> np.uint64(32)
    bigram_text_ids, _, bigram_counts = count_distinct_pairs(
        word_text_ids[bigram_starts], bigram_hashes
    )
    metrics = [
        compute_char_fraction(symbol_positions[is_prose]),
        compute_char_fraction(symbol_positions[~is_prose]),
        compute_char_fraction(np.flatnonzero(characters.kinds == DIGIT)),
        compute_char_fraction(np.flatnonzero(characters.points == ord("\n"))),
        compute_word_fraction(
            word_text_ids[(characters.kinds[words.ends - 1] == CAPITAL) & (lengths > 1)]
        ),
        compute_word_fraction(word_text_ids[lengths <= 3]),
        compute_word_fraction(word_text_ids[lengths > 20]),
        compute_word_fraction(
            word_text_ids[
                bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
            ]
        ),
        compute_word_fraction(np.repeat(bigram_text_ids, bigram_counts - 1)),
        _count_duplicate_line_chars(characters) / n_characters.clip(1),
    ]
    flat_indices = word_text_ids * _WORD_BUCKETS + (
        hashes % np.uint64(_WORD_BUCKETS)
    ).astype(np.int64)
    word_counts = np.bincount(flat_indices, minlength=n_texts * _WORD_BUCKETS).reshape(
        n_texts, _WORD_BUCKETS
    )
    values = np.column_stack([*metrics, word_counts / n_words.clip(1)[:, None]]).astype(
        "<f2", order="C"
    )
    return bytes_to_arrow_array(
        values.reshape(-1).view(np.uint8), np.arange(n_texts + 1) * 2 * values.shape[1]
    )


def _count_duplicate_line_chars(characters: Characters) -> np.ndarray:
    """Count the characters in each text's duplicate lines, excluding first occurrences."""
    starts, ends = characters.runs(characters.points != ord("\n"))
    codes = characters.spans(starts, ends).dictionary_encode().indices.to_numpy()
    line_lengths = np.zeros(len(codes), np.int64)
    line_lengths[codes] = ends - starts
    text_ids, line_codes, counts = count_distinct_pairs(
        offsets_to_segment_ids(np.searchsorted(starts, characters.offsets)), codes
    )
    return np.bincount(
        text_ids, (counts - 1) * line_lengths[line_codes], len(characters.offsets) - 1
    )
