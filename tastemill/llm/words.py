"""Vectorized tokenization and word hashing for batches of texts inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.operators.arrays import pickle_module_by_value

# Texts are processed in batches of about this many bytes, so the per-word arrays fit in the CPU cache.
BATCH_BYTES = 1 << 19

_SPACE = 0x20
_WHITESPACE_TO_SPACE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
)
# Non-ASCII punctuation and spaces in UTF-8, as (lead byte, min second byte, max second byte, length):
# U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
_MULTIBYTE_SEPARATORS = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit integers."""
    mixed = values.view(np.uint64) + _HASH_MULTIPLIER
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes, excluding each slice's last element, sum to less than ``target_size``."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_batch_slices(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` bytes each, without splitting any text."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, content = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        content[offsets[0] : offsets[-1]].to_pybytes() if content else b""
    ), offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, preserving case and punctuation."""
        data, text_starts = _to_padded_bytes(texts, _WHITESPACE_TO_SPACE)
        return cls._between_gaps(data, text_starts, data == _SPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words."""
        data, text_starts = _to_padded_bytes(
            pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE
        )
        is_separator = data == _SPACE
        for lead_byte, low, high, length in _MULTIBYTE_SEPARATORS:
            matches = np.flatnonzero(data == lead_byte)
            matches = matches[(data[matches + 1] >= low) & (data[matches + 1] <= high)]
            is_separator[matches[:, None] + np.arange(length)] = True
        return cls._between_gaps(data, text_starts, is_separator)

    @classmethod
    def _between_gaps(
        cls, data: np.ndarray, text_starts: np.ndarray, is_separator: np.ndarray
    ) -> "Words":
        edges = np.flatnonzero(np.diff(is_separator, prepend=True))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def opens_text(self) -> np.ndarray:
        """Return a mask that selects the first word of each text."""
        is_first = np.zeros(len(self) + 1, bool)
        is_first[self.bounds] = True
        return is_first[:-1]

    def per_text(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-word values by text; a text without words gets zero."""
        has_words = self.counts > 0
        reduced = np.zeros((len(has_words), *values.shape[1:]), values.dtype)
        reduced[has_words] = reducer.reduceat(values, self.bounds[:-1][has_words])
        return reduced

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their own text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.text_starts[
            np.searchsorted(self.text_starts, positions, "right") - 1
        ]
        return (
            positions
            - starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, starts)
        )

    def short_hashes(
        self, starts: np.ndarray, lengths: np.ndarray, seed: np.ndarray | int = 0
    ) -> np.ndarray:
        """Hash up to the first eight bytes of each given span of ``data``."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return mix64(
            (windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
            ^ mix64(np.atleast_1d(seed))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word."""
        lengths = self.ends - self.starts
        hashes = self.short_hashes(self.starts, lengths) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) >> 3
        indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            indices,
            self.short_hashes(
                self.starts[indices] + offsets, lengths[indices] - offsets, offsets
            ),
        )
        return hashes

    def ngrams(self, n: int, keep_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the word n-gram hashes of all texts, in order, and each text's offsets into them.

        With ``keep_short``, a text with at least one but fewer than ``n`` words yields one hash of all its words.
        """
        counts = self.counts
        padded_starts = self.bounds[:-1] + (n - 1) * np.arange(len(counts))
        padded = np.zeros(len(self) + (n - 1) * (len(counts) + 1), np.uint64)
        padded[concat_ranges(padded_starts, counts)] = self.hashes()
        rolling_hashes = np.zeros(len(padded) - n + 1, np.uint64)
        for shift in range(n):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        sizes = np.maximum(counts - n + 1, keep_short & (counts > 0))
        return mix64(
            rolling_hashes[concat_ranges(padded_starts, sizes)]
        ), sizes_to_offsets(sizes)


def _to_padded_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return translated bytes and text offsets, with a space after each text and end padding for eight-byte reads."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    content, offsets = utf8_bytes(
        pc.binary_join_element_wise(texts.fill_null(""), empty, space)
    )
    return (
        np.frombuffer(
            bytearray(content + b" " * 8).translate(translation_table), np.uint8
        ),
        offsets,
    )


pickle_module_by_value(__name__)
