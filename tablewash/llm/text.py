"""Vectorised access to the characters, words and other spans in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from xxhash import xxh3_64_intdigest

# Character kinds. Word characters are those with kind >= MARK.
OTHER, SPACE, MARK, DIGIT, LETTER, CAPITAL = range(6)
_CLASSES = {
    SPACE: r"\s+",
    MARK: r"\p{M}",
    DIGIT: r"\p{N}",
    LETTER: r"\p{L}",
    CAPITAL: r"\p{Lu}",
}
_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each position covered by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its element offsets."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_arrow_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """View the bytes of ``data`` between consecutive offsets as an Arrow array."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text that is deterministic across machines.

    Nearly all words fit in 16 bytes, so they take a vectorised path that reads and mixes two 64-bit integers.
    """
    data, offsets = get_bytes_and_offsets(texts)
    starts, lengths = offsets[:-1], np.diff(offsets)
    windows = np.ndarray(
        len(data) + 9, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=(1,)
    )
    hashes = _splitmix64(lengths.astype(np.uint64))
    for byte_offset in (0, 8):
        hashes = _splitmix64(
            hashes
            ^ windows[starts + byte_offset]
            & _LOW_BYTES[(lengths - byte_offset).clip(0, 8)]
        )
    long_indices = np.flatnonzero(lengths > 16)
    hashes[long_indices] = [
        xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]]) for i in long_indices
    ]
    return hashes


@dataclass(frozen=True)
class Words:
    """The words (runs of letters and digits) in a batch of texts, in order.

    ``starts`` and ``ends`` are character positions, and ``offsets`` delimits the words of each text. ``codes``
    index into ``vocabulary``, which is lowercased after dictionary encoding and may therefore contain duplicates.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a case-insensitive hash of each word."""
        return hash_texts(self.vocabulary)[self.codes]


class Characters:
    """Concatenated texts, stored as per-character code points and kinds, with ``offsets`` delimiting each text."""

    def __init__(self, texts: pa.Array) -> None:
        self._bytes, byte_offsets = get_bytes_and_offsets(texts)
        self._byte_at = np.flatnonzero(np.append(self._bytes & 0xC0 != 0x80, True))
        self.points = np.frombuffer(
            str(self._bytes.data, "utf-8").encode("utf-32-le"), np.uint32
        )
        self.kinds = _kinds_by_code_point().take(self.points)
        self.offsets = np.searchsorted(self._byte_at, byte_offsets)

    def borders(self) -> np.ndarray:
        """Return a boolean mask of text boundaries. Its length is the number of characters plus one."""
        is_boundary = np.zeros(len(self.points) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal runs where ``mask`` is true, split at text boundaries."""
        is_boundary = self.borders()
        is_boundary[1:-1] |= mask[1:] != mask[:-1]
        return (
            np.flatnonzero(mask & is_boundary[:-1]),
            np.flatnonzero(mask & is_boundary[1:]) + 1,
        )

    def between(self, positions: np.ndarray) -> pa.Array:
        """Return the substrings between consecutive character positions, which must be sorted ascending."""
        return bytes_to_arrow_array(self._bytes, self._byte_at[positions], pa.string())

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the substrings for sorted, non-overlapping spans."""
        positions = np.append(np.column_stack([starts, ends]), len(self.points))
        return self.between(positions).take(np.arange(0, 2 * len(starts), 2))

    def words(self) -> Words:
        """Split the texts into words."""
        starts, ends = self.runs(self.kinds >= MARK)
        encoded = self.spans(starts, ends).dictionary_encode()
        offsets = np.searchsorted(starts, self.offsets)
        return Words(
            starts,
            ends,
            offsets,
            encoded.indices.to_numpy(),
            pc.utf8_lower(encoded.dictionary),
        )


def count_distinct_pairs(
    segment_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (segment id, 32-bit code) pairs and their counts."""
    pairs, counts = np.unique(
        segment_ids << 32 | codes.astype(np.int64), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@cache
def _kinds_by_code_point() -> np.ndarray:
    """Classify every code point with the tokenizer's regex engine, so both agree on recent Unicode additions."""
    code_points = np.concatenate(
        [np.arange(0xD800, dtype="<u4"), np.arange(0xE000, 0x110000, dtype="<u4")]
    )
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([value]): value for value in range(256)}
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in _CLASSES.items():
        matcher = tiktoken.Encoding(
            "kinds", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = bytes(matcher.encode_ordinary(all_chars)).decode()
        kinds[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    return kinds
