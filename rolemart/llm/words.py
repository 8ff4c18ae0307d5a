"""Vectorised tokenisation and n-gram hashing over UTF-8 bytes, without creating a Python string per text or word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rolemart.llm.ragged import lengths_to_offsets, concat_ranges, splitmix64

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each ASCII-lowercased word, computed by summing the hashes of its 8-byte chunks."""
        lowercased = np.zeros(len(self.data) + 8, np.uint8)
        lowercased[:-8] = self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(
            32
        )
        byte_windows = np.ndarray(len(self.data), "<u8", lowercased, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_idx = concat_ranges(0, chunk_counts)
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * chunk_idx
        chunk_lengths = np.minimum(np.repeat(self.ends, chunk_counts) - chunk_starts, 8)
        chunks = byte_windows[chunk_starts] << (64 - 8 * chunk_lengths).view(np.uint64)
        salt = (8 * chunk_idx + chunk_lengths).view(np.uint64) * _HASH_MULTIPLIER
        return np.add.reduceat(
            splitmix64(chunks + salt), lengths_to_offsets(chunk_counts)[:-1]
        )

    def strings(self) -> pa.Array:
        return from_utf8(
            self.data[~_is_whitespace(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split each text on ASCII whitespace. A null text produces no words."""
    data, offsets = to_utf8(texts)
    in_word = ~_is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return TokenizedTexts(
        data,
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def ngram_hashes(
    values: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each sequence's n-grams. A non-empty sequence shorter than ``n`` is one n-gram."""
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + n - 1)
    padded = np.zeros(starts[-1] + n - 1, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = values
    rolling_hashes = np.full(starts[-1], n, np.uint64)
    for step in range(n):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = np.maximum(lengths - n + 1, lengths > 0)
    return splitmix64(
        rolling_hashes[concat_ranges(starts[:-1], counts)]
    ), lengths_to_offsets(counts)


def to_utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of the strings, which must be non-null and valid UTF-8."""
    utf32_bytes = to_utf8(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        np.asarray(pc.utf8_length(texts))
    )


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
