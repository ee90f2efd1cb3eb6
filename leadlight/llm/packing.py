"""Sequence packing for training data, ordered along a Hilbert space-filling curve.

Each document's hashed token counts are projected to a few dimensions, and the Hilbert index of that
point is used as the sort key. The corpus is range-partitioned, sorted by this key and split into
sequences, so similar documents are packed together. Each partition is given its global token offset,
so only the final sequence can be short and the result does not depend on the partitioning.
"""

from __future__ import annotations

import itertools
import os
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    lit,
    repeat,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from leadlight.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)
from leadlight.llm.corpus import (
    ColumnBatch,
    iter_chunks,
    choose_group_count,
    map_partitions,
    checkpoint_to_storage,
    texts,
    as_utf8_bytes,
)
from leadlight.llm.pages import lengths_and_content
from leadlight.llm.words import WordCache, TokenizedWords
from leadlight.sources.sizes import input_bytes

SEQUENCE_TOKENS = 4096

_FEATURES = 256
_DIMENSIONS = 6
_BITS_PER_DIMENSION = 6
# Salt the curve key with low-order hash bits so that documents sharing a hot key can span partitions.
# The combined key fits exactly in a double.
_TIEBREAK_BITS = 16
_TOKENS_PER_RANGE = 16 << 20
_TOKENS_PER_WEIGHT = 1024
_CHUNK_BYTES = 4 << 20
_TEXTS_PER_CALL = 4096
# Each task encodes a distinct word only once, so larger tasks do less encoding per input byte.
_STORED_BYTES_PER_TASK = 128 << 20
# A tokenizer is assumed to ignore whitespace if it encodes this text identically whole and word by word.
_WHITESPACE_PROBE = b"It's  one,\ttwo\r\n3.5 caf\xc3\xa9s (or\x0bso)\x0c!"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize the corpus, pack it into sequences and return one row per document segment.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields only that id.
    Long documents span multiple sequences. Duplicate rows are kept and packed adjacently, and an empty
    corpus yields no rows. The output columns are ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id`` (zero-based), ``offset`` (token offset in the sequence),
    ``curve_key`` and ``token_ids`` (little-endian unsigned 32-bit integers).
    """
    if sequence_tokens < 1:
        raise ValueError(f"a sequence cannot hold {sequence_tokens} tokens")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    ).newbyteorder("<")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        encode = _TextEncoder(tokenizer_json)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids, counts = encode(chunk["text"].to_pylist())
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            yield {
                "doc_id": chunk["doc_id"],
                "tie": chunk["tie"],
                "curve_key": hilbert_keys(
                    _project_to_grid(ids, counts, seed), _BITS_PER_DIMENSION
                ),
                "doc_tokens": counts,
                "ids": _ids_to_binary(ids.astype(id_dtype), counts),
            }

    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        max(input_bytes(docs) // _STORED_BYTES_PER_TASK, num_cores),
        np.iinfo(np.int32).max,
    )
    text_rows = (
        texts(docs)
        .coalesce(num_tasks)
        .select("doc_id", xxhash64("doc_id", "text").alias("tie"), as_utf8_bytes())
    )
    encoded = map_partitions(
        text_rows,
        tokenize,
        "doc_id long, tie long, curve_key long, doc_tokens long, ids binary",
    )
    sort_key = shiftleft("curve_key", _TIEBREAK_BITS) + shiftrightunsigned(
        "tie", 64 - _TIEBREAK_BITS
    )
    sorted_docs, partition_offsets = _range_partition_and_sort(
        checkpoint_to_storage(encoded.withColumn("place", sort_key.cast("double")))
    )
    return map_partitions(
        sorted_docs,
        lambda batches: _split_into_sequences(
            batches, partition_offsets, sequence_tokens, id_dtype
        ),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "curve_key long, token_ids binary",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``doc_ids``, ``n_tokens`` and padded ``token_ids``.

    Short sequences are padded with ``pad_id`` unless their length is a power of two.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_bytes = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        "n_tokens",
        concat(token_bytes, padding).alias("token_ids"),
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits gives the Gray code of the key, which is decoded here.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class _TextEncoder:
    """Encode texts as token ids, caching per distinct word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threading, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_each, pa.large_binary())
        self._by_word = self._encode_each([_WHITESPACE_PROBE]) == [
            b"".join(self._encode_each(_WHITESPACE_PROBE.split()))
        ]

    def __call__(self, documents: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all documents and the token count of each."""
        if not self._by_word:
            return _ids_from_binary(
                pa.array(self._encode_each(documents)), np.dtype(np.uint32)
            )
        words = TokenizedWords(documents)
        vocabulary, word_ids = words.encode()
        ids, counts = _ids_from_binary(self._cache(vocabulary), np.dtype(np.uint32))
        lengths = counts[word_ids]
        return ids[
            concat_ranges(lengths_to_offsets(counts)[word_ids], lengths)
        ], np.diff(lengths_to_offsets(lengths)[words.bounds])

    def _encode_each(self, items: Sequence[bytes]) -> list[bytes]:
        batches = itertools.batched(
            (item.decode(errors="replace") for item in items), _TEXTS_PER_CALL
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            array("I", encoding.ids).tobytes()
            for encoding in itertools.chain.from_iterable(encodings)
        ]


def _project_to_grid(ids: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """Map each document to a grid cell by random projection of its square-rooted hashed token frequencies."""
    token_to_feature = (
        mix64(np.arange(int(ids.max()) + 1)) % np.uint64(_FEATURES)
    ).astype(np.int64)
    feature_counts = np.bincount(
        parent_indices(counts) * _FEATURES + token_to_feature[ids],
        minlength=len(counts) * _FEATURES,
    )
    vectors = np.sqrt(feature_counts.reshape(-1, _FEATURES), dtype=np.float64)
    vectors -= vectors.mean(axis=1, keepdims=True)
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    points = (
        vectors
        @ np.random.default_rng(seed).standard_normal((_FEATURES, _DIMENSIONS))
        / norms
    )
    # The coordinates are standard normal, so the logistic function maps them almost uniformly onto the grid.
    grid_size = 1 << _BITS_PER_DIMENSION
    return np.minimum(grid_size / (1 + np.exp(-1.7 * points)), grid_size - 1).astype(
        np.int64
    )


def _range_partition_and_sort(encoded: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Range-partition and sort along the curve; return the result and each partition's global token offset.

    Boundaries are fixed before the shuffle, so a lost partition is recomputed with exactly the same rows.
    """
    (total_tokens,) = encoded.agg(F.sum("doc_tokens")).first()
    target_partitions = choose_group_count(
        encoded.sparkSession, total_tokens or 0, _TOKENS_PER_RANGE
    )
    # Weight documents by length to balance tokens across partitions, even when long documents cluster.
    weight = (col("doc_tokens") / _TOKENS_PER_WEIGHT + 1).cast("int")
    weighted_keys = encoded.select(
        explode(array_repeat("place", weight)).alias("place")
    )
    quantiles = weighted_keys.approxQuantile(
        "place",
        [i / target_partitions for i in range(target_partitions)],
        max(0.05 / target_partitions, 1e-6),
    )
    splits = [-np.inf, *sorted({0.0, *quantiles[1:]}), np.inf]
    bucketed = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(
        encoded
    )
    bucketed = bucketed.withColumn(
        "range", col("range").cast("int").alias("range", metadata={})
    )
    token_counts = dict(bucketed.groupBy("range").sum("doc_tokens").collect())
    partition_offsets = lengths_to_offsets(
        np.array(
            [
                token_counts.get(partition_id, 0)
                for partition_id in range(len(splits) - 1)
            ]
        )
    )
    return (
        bucketed.repartitionById(len(splits) - 1, "range").sortWithinPartitions(
            "place", "tie"
        ),
        partition_offsets,
    )


def _split_into_sequences(
    batches: Iterator[pa.RecordBatch],
    partition_offsets: np.ndarray,
    sequence_tokens: int,
    id_dtype: np.dtype,
) -> Iterator[ColumnBatch]:
    """Concatenate one partition's documents and split them into segments at sequence boundaries."""
    position = None
    for chunk in iter_chunks(batches, _CHUNK_BYTES, "ids"):
        position = (
            partition_offsets[chunk["range"][0].as_py()]
            if position is None
            else position
        )
        doc_lengths = chunk["doc_tokens"].to_numpy()
        doc_offsets = position + lengths_to_offsets(doc_lengths)
        split_points = np.union1d(
            doc_offsets,
            np.arange(
                position + -position % sequence_tokens, doc_offsets[-1], sequence_tokens
            ),
        )
        segment_starts = split_points[:-1]
        segment_lengths = np.diff(split_points)
        doc_idx = np.searchsorted(doc_offsets, segment_starts, side="right") - 1
        ids, _ = _ids_from_binary(chunk["ids"], id_dtype)
        yield {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "start": segment_starts - doc_offsets[doc_idx],
            "length": segment_lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": segment_starts // sequence_tokens,
            "offset": segment_starts % sequence_tokens,
            "curve_key": chunk["curve_key"].take(doc_idx),
            "token_ids": _ids_to_binary(ids.astype("<u4"), segment_lengths),
        }
        position = doc_offsets[-1]


def _ids_to_binary(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(counts * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def _ids_from_binary(
    column: pa.Array, id_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    lengths, content = lengths_and_content(column)
    return np.frombuffer(content, id_dtype), lengths // id_dtype.itemsize
