"""Vectorized word tokenization for batches of texts, with no per-word Python loop."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leadlight.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    mix64,
    factorize_keys,
    stable_argsort,
)
from leadlight.llm.pages import lengths_and_content

# Lookup tables indicating whether each byte value is a word character.
NON_WHITESPACE_MASK = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

_CACHE_BYTES = 80 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_VALUE_BYTES = 31


def lower_case(texts: Sequence[bytes]) -> list[bytes]:
    """Lowercase UTF-8 texts, including non-ASCII letters."""
    return [
        (
            text.lower()
            if text.isascii()
            else text.decode(errors="replace").lower().encode()
        )
        for text in texts
    ]


def lengths_of(values: Sequence[bytes]) -> np.ndarray:
    """Return the length of each value."""
    return np.fromiter(map(len, values), np.int64, len(values))


def hashes_of(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value that is stable across machines."""
    lengths, content = lengths_and_content(values)
    return _hash_byte_ranges(content, lengths_to_offsets(lengths)[:-1], lengths)


def _hash_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all ranges eight bytes at a time. Ranges of up to seven bytes never collide with each other."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    prefixes = uint64_view[starts]
    prefixes &= _LOW_BYTE_MASKS[np.minimum(lengths, 7)]
    prefixes |= lengths.view(np.uint64) << np.uint64(56)
    hashes, pending_idx = mix64(prefixes), np.flatnonzero(lengths > 7)
    for offset in range(7, _LONG_VALUE_BYTES, 8):
        remaining = lengths[pending_idx] - offset
        hashes[pending_idx] = combine_hashes(
            hashes[pending_idx],
            uint64_view[starts[pending_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending_idx = pending_idx[remaining > 8]
    stops = starts[pending_idx] + lengths[pending_idx]
    hashes[pending_idx] = [
        xxhash.xxh3_64_intdigest(data[start:stop])
        for start, stop in zip(starts[pending_idx], stops)
    ]
    return hashes


class TokenizedWords:
    """A batch of texts tokenized into words, in order. A word is a maximal run of bytes in ``alphabet``.

    Text ``i`` starts at byte ``text_starts[i]`` of ``data`` and contains the words in the range
    ``[bounds[i], bounds[i + 1])``. Word ``j`` is ``data[starts[j]:stops[j]]``.
    """

    def __init__(self, texts: Sequence[bytes], alphabet: bytes = NON_WHITESPACE_MASK):
        self.data = b"\n".join([b"", *texts, b""])
        is_word_byte = np.frombuffer(self.data.translate(alphabet), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.stops = self._edges[0::2], self._edges[1::2]
        self.text_starts = lengths_to_offsets(lengths_of(texts) + 1) + 1
        self.bounds = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.bounds)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        if len(self.starts) == 0:
            return pa.array([], pa.large_binary()), np.zeros(0, np.int64)
        # Words and delimiters alternate in ``data``, so Arrow can read it zero-copy.
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        tokens = pa.Array.from_buffers(pa.large_binary(), len(self._edges) - 1, buffers)
        first_idx, word_ids = factorize_keys(self.hashes())
        vocabulary = tokens.take(2 * first_idx)
        long_word_idx = np.flatnonzero(self.stops - self.starts > 7)
        if vocabulary.take(word_ids[long_word_idx]).equals(
            tokens.take(2 * long_word_idx)
        ):
            return vocabulary, word_ids
        # Hash collision: fall back to Arrow's much slower dictionary encoding, which compares the actual values.
        encoded = tokens[::2].dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word, consistent with ``hashes_of``."""
        return _hash_byte_ranges(self.data, self.starts, self.stops - self.starts)


class WordCache:
    """Memoizes an expensive per-word function in flat arrays. When full, it evicts the most recently added half."""

    def __init__(
        self, compute: Callable[[list[bytes]], Sequence], value_type: pa.DataType
    ):
        self._compute = compute
        self._words = pa.array([b""], pa.large_binary())
        self._values = pa.array(compute([b""]), value_type)
        # Word hashes in ascending order, and the index of each in ``_words`` and ``_values``.
        self._hashes = hashes_of(self._words)
        self._places = np.zeros(1, np.int64)

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        """Return the function's value for each of the given distinct words, computing it on a cache miss."""
        if (
            sum(
                array.nbytes
                for array in (self._words, self._values, self._hashes, self._places)
            )
            > _CACHE_BYTES
        ):
            keep_mask = self._places <= len(self._places) // 2
            self._hashes, self._places = (
                self._hashes[keep_mask],
                self._places[keep_mask],
            )
            self._words, self._values = (
                self._words[: keep_mask.sum()],
                self._values[: keep_mask.sum()],
            )

        hashes = hashes_of(vocabulary)
        order = stable_argsort(hashes)
        hashes = hashes[order]
        words = vocabulary.cast(pa.large_binary()).take(order)
        insert_idx = np.searchsorted(self._hashes, hashes)
        entry_idx = self._places[insert_idx % len(self._places)]
        is_new = pc.not_equal(self._words.take(entry_idx), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_new)
        new_values = pa.array(
            self._compute(new_words.to_numpy(zero_copy_only=False).tolist()),
            self._values.type,
        )
        entry_idx[is_new] = len(self._words) + np.arange(len(new_words))
        self._hashes = np.insert(self._hashes, insert_idx[is_new], hashes[is_new])
        self._places = np.insert(self._places, insert_idx[is_new], entry_idx[is_new])
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, new_values])
        # Arrow's memory pool would otherwise retain the memory of every previous copy of the two arrays.
        pa.default_memory_pool().release_unused()
        return self._values.take(entry_idx[stable_argsort(order)])
