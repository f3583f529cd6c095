"""Weighted MinHash document fingerprints using consistent weighted sampling.

Two fingerprints match at a sample with a probability equal to the generalised Jaccard similarity of the
texts: the sum of per-word minimum weights divided by the sum of per-word maximum weights. A word's weight is
``1 + log(count)``. See Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching" (2010).
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length, lit, sequence, size, substring

from tablewash.functions.sql import quote
from tablewash.llm.execution import (
    SLICE_BYTES,
    make_arrow_udf,
    slices_by_size,
    sanitize_text,
)
from tablewash.llm.text import (
    SPACE,
    Characters,
    count_distinct_pairs,
    bytes_to_arrow_array,
    hash_texts,
    offsets_to_segment_ids,
)

SAMPLE_BYTES = 2
# Samples are drawn in bands, and random numbers in chunks of terms, to keep the working arrays small.
_BAND, _CHUNK = 32, 2048
_LABEL_BITS = np.uint64(8 * SAMPLE_BYTES)


def with_fingerprints(
    docs: DataFrame, columns: Mapping[str, str], n_samples: int = 64, seed: int = 0
) -> DataFrame:
    """Add a binary fingerprint for each text column; ``columns`` maps output names to input column names.

    Runs in a single pass with no shuffle. Words are split on whitespace and lowercased. Each sample is
    stored as a 16-bit hash, which adds 1/65536 to the collision rate.

    Equal texts have equal fingerprints. Null, empty and blank texts get all zeros, which matches no other
    fingerprint at any sample. Texts are never truncated. All rows and columns are preserved, including duplicate
    rows, except that existing columns with an output name are replaced. Empty input returns no rows.
    """
    if n_samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    output_cols = list(columns)

    def fingerprint_columns(*texts: pa.Array) -> pa.Array:
        results = [
            pa.array([], pa.struct([(name, pa.binary()) for name in output_cols]))
        ]
        for rows in slices_by_size(
            sum(pc.binary_length(array).to_numpy() for array in texts),
            SLICE_BYTES * len(texts),
        ):
            encoded = pa.concat_arrays(
                [array[rows] for array in texts]
            ).dictionary_encode()
            fingerprints = fingerprint_texts(encoded.dictionary, n_samples, seed)
            indices_by_col = encoded.indices.to_numpy().reshape(len(texts), -1)
            results.append(
                pa.StructArray.from_arrays(
                    [fingerprints.take(indices) for indices in indices_by_col],
                    output_cols,
                )
            )
        return pa.concat_arrays(results)

    return_type = (
        f"struct<{', '.join(f'{quote(name)}: binary' for name in output_cols)}>"
    )
    fingerprints = make_arrow_udf(fingerprint_columns, return_type)(
        *(sanitize_text(quote(name)) for name in columns.values())
    )
    passthrough_cols = [quote(name) for name in docs.drop(*output_cols).columns]
    return docs.select(*passthrough_cols, inline(F.array(fingerprints)))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    width = lit(SAMPLE_BYTES)
    positions = sequence(lit(1), length(left), width)
    matches = F.filter(
        positions,
        lambda pos: substring(left, pos, width) == substring(right, pos, width),
    )
    return size(matches) * SAMPLE_BYTES / length(left)


def fingerprint_texts(texts: pa.Array, n_samples: int, seed: int) -> pa.Array:
    """Fingerprint a slice of texts. Random values are computed once per term, a distinct (word, count) pair."""
    characters = Characters(texts)
    starts, ends = characters.runs(characters.kinds != SPACE)
    raw_words = characters.spans(starts, ends).dictionary_encode()
    words = pc.utf8_lower(raw_words.dictionary).dictionary_encode()
    text_ids = offsets_to_segment_ids(np.searchsorted(starts, characters.offsets))
    text_ids, word_ids, counts = count_distinct_pairs(
        text_ids, words.indices.take(raw_words.indices).to_numpy()
    )
    terms, term_ids = np.unique(word_ids << 32 | counts, return_inverse=True)
    hashes = hash_texts(words.dictionary)[terms >> 32]
    weights = 1 + np.log(terms & 0xFFFFFFFF)
    terms_by_text = np.split(
        term_ids, np.searchsorted(text_ids, np.arange(1, len(texts)))
    )

    samples = np.zeros((len(texts), n_samples), f">u{SAMPLE_BYTES}")
    for band_start in range(0, n_samples, _BAND):
        band = np.arange(band_start, min(band_start + _BAND, n_samples))
        weighted_hashes = np.empty((len(terms), len(band)), np.uint64)
        for chunk in (
            slice(start, start + _CHUNK) for start in range(0, len(terms), _CHUNK)
        ):
            weighted_hashes[chunk] = _weighted_hash_values(
                hashes[chunk], weights[chunk], band, seed
            )
        for row, text_terms in zip(samples, terms_by_text, strict=False):
            if len(text_terms):
                row[band] = weighted_hashes.take(text_terms, axis=0).min(axis=0)
    return bytes_to_arrow_array(
        samples.reshape(-1).view(np.uint8),
        np.arange(len(texts) + 1) * n_samples * SAMPLE_BYTES,
    )


def _weighted_hash_values(
    hashes: np.ndarray, weights: np.ndarray, band: np.ndarray, seed: int
) -> np.ndarray:
    """Compute a weighted hash per term and sample; the caller takes the minimum over each text's terms.

    The high bits hold the positive float that the method minimises, whose bit pattern preserves sort order. The
    low bits hold the sample itself: a non-zero hash of the term and its quantised log weight.
    """

    def draw_uniform(stream: int) -> np.ndarray:
        return (
            (draw_bits(stream) >> 9).view(np.int32).astype(np.float32) + 0.5
        ) * 2.0**-23

    def draw_bits(stream: int) -> np.ndarray:
        salts = _fmix32(
            _fmix32((8 * band + stream + 1).astype(np.uint32)) + np.uint32(seed % 2**32)
        )
        return _fmix32(
            (hashes >> np.uint64(32 * (stream % 2))).astype(np.uint32)[:, None] ^ salts
        )

    # The negative log of the product of two uniform variates is a Gamma(2, 1) variate.
    step = -np.log(draw_uniform(0) * draw_uniform(1))
    scale = -np.log(draw_uniform(2) * draw_uniform(3))
    offset = draw_uniform(4)
    level = np.floor(np.log(weights).astype(np.float32)[:, None] / step + offset)
    sort_key = scale * np.exp(step * (offset - level - 1))
    sample_hash = np.maximum(
        _fmix32(draw_bits(5) + level.astype(np.int32).view(np.uint32))
        >> 32 - 8 * SAMPLE_BYTES,
        1,
    )
    return sort_key.view(np.uint32).astype(np.uint64) << _LABEL_BITS | sample_hash


def _fmix32(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finaliser to 32-bit integers in place."""
    values ^= values >> 16
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> 13
    values *= np.uint32(0xC2B2AE35)
    values ^= values >> 16
    return values
