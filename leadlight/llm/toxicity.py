"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and another on non-toxic text. Each window of a
document is compressed with both, and its *gain* is the number of bytes the toxic dictionary saves.
Logistic calibration maps the counts of windows that reach several gain thresholds to a probability.
Each count comes from the densest passage, so a large amount of clean text cannot dilute a toxic one.

Even in a toxic document only a few percent of the words are toxic, and chance matches in the rest
would overwhelm the signal. Each window is therefore a single word with its delimiters, and the toxic
dictionary is trained only on words from toxic documents whose stems are rare in non-toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from leadlight.llm.arrays import (
    distinct_counts,
    iter_groups,
    factorize_keys,
    parent_indices,
)
from leadlight.llm.corpus import iter_chunks, texts, as_utf8_bytes
from leadlight.llm.words import (
    ALPHANUMERIC_MASK,
    WordCache,
    TokenizedWords,
    hashes_of,
    lower_case,
)

GAIN_THRESHOLDS = (1, 2, 3, 5)
PASSAGE_WORDS = 200
TOXICITY_THRESHOLD = 0.5

_TOXIC_DICTIONARY_BYTES = 16 << 10
_ORDINARY_DICTIONARY_BYTES = 128 << 10
_COMPRESSION_LEVEL = 6
# Zstandard stores tiny inputs uncompressed. Compressible padding ensures every match affects the output size.
_WINDOW_PADDING = b"\x01" * 32
_STEM_LENGTHS = range(4, 11)
# A toxic stem must be this many times more likely in toxic text, with at least this G-test statistic.
_MIN_RATE_RATIO, _MIN_EVIDENCE = 8, 12
# It must also occur in at least three toxic documents that are covered by fewer than four higher-ranked stems.
_MIN_NEW_DOCUMENTS, _MARKS_PER_DOCUMENT = 3, 4
_RIDGE, _NEWTON_STEPS = 0.2, 40
# Tokenize in chunks, because tokenization uses many times the input size in memory.
_FITTING_CHUNK_BYTES = 512 << 10
_SCORING_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic and non-toxic compression dictionaries, and the calibration weights for ``_features``."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            gain_cache = _build_gain_cache(self.toxic, self.ordinary)
            for batch in batches:
                yield pa.array(
                    _sigmoid(
                        _features(batch, gain_cache, _SCORING_CHUNK_BYTES)
                        @ self.weights
                    )
                )

        return toxicity(coalesce(text, lit("")).cast("binary"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 2_500,
    max_example_bytes: int = 16 << 10,
) -> ToxicityModel:
    """Train the dictionaries and fit the calibration on a bounded sample of labelled documents.

    ``labels`` has the columns ``doc_id`` and ``toxic``. Rows with a null id or a label other than 0 or 1
    are ignored, and an id with both labels counts as toxic. Up to ``examples_per_class`` ids per label
    are sampled by hash, and their texts are deduplicated and filtered to those of at most
    ``max_example_bytes``. The sample is reweighted to match the toxic rate in ``labels``. With no toxic
    examples, every score is below 0.5.
    """
    valid_labels_df = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    non_toxic_ids, toxic_ids = (
        valid_labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(examples_per_class)
        for label in (0, 1)
    )
    sample = (
        texts(docs)
        .join(broadcast(non_toxic_ids.union(toxic_ids)), "doc_id")
        .filter(octet_length("text") <= max_example_bytes)
        .groupBy(as_utf8_bytes())
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("text"))
        .limit(2 * examples_per_class)
        .toArrow()
    )
    (toxic_rate,) = valid_labels_df.agg(avg("toxic")).first()
    return _fit_model(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy() == 1,
        toxic_rate or 0.0,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) for each input row.

    The score depends only on the full text, so identical texts get identical scores. A null or empty
    text has no toxic windows and is scored from the calibration intercept alone. No shuffle is needed.
    """
    scored_df = texts(docs).select("doc_id", model.score(col("text")).alias("score"))
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, preserving all input columns."""
    return docs.filter(model.score(docs["text"]) < TOXICITY_THRESHOLD)


def _fit_model(
    examples: pa.Array, is_toxic: np.ndarray, toxic_rate: float
) -> ToxicityModel:
    toxic_texts, non_toxic_texts = _build_training_texts(examples, is_toxic)
    toxic_dict = _train_dictionary(toxic_texts, _TOXIC_DICTIONARY_BYTES)
    non_toxic_dict = _train_dictionary(non_toxic_texts, _ORDINARY_DICTIONARY_BYTES)
    features = _features(
        examples, _build_gain_cache(toxic_dict, non_toxic_dict), _FITTING_CHUNK_BYTES
    )
    return ToxicityModel(
        toxic_dict,
        non_toxic_dict,
        tuple(_fit_calibration(features, is_toxic, toxic_rate).tolist()),
    )


def _words_by_chunk(documents: pa.Array, chunk_bytes: int) -> Iterator[TokenizedWords]:
    for chunk in iter_chunks([pa.record_batch({"text": documents})], chunk_bytes):
        yield TokenizedWords(lower_case(chunk["text"].to_pylist()), ALPHANUMERIC_MASK)


def _dictionary_encode_words(examples: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the vocabulary of all examples, and each example as an array of vocabulary indices."""
    vocabularies, documents = [pa.array([], pa.large_binary())], []
    for words in _words_by_chunk(examples, _FITTING_CHUNK_BYTES):
        vocabulary, word_ids = words.encode()
        documents += np.split(
            (word_ids + sum(map(len, vocabularies))).astype(np.int32),
            words.bounds[1:-1],
        )
        vocabularies.append(vocabulary)
    all_words = pa.concat_arrays(vocabularies)
    first_idx, global_ids = factorize_keys(hashes_of(all_words))
    return all_words.take(first_idx), [
        global_ids[word_ids].astype(np.int32) for word_ids in documents
    ]


def _build_training_texts(
    examples: pa.Array, is_toxic: np.ndarray
) -> tuple[list[bytes], list[bytes]]:
    """Return the toxic words of each toxic example and the non-toxic words of each non-toxic example."""
    vocabulary, documents = _dictionary_encode_words(examples)
    is_toxic_word = _toxic_word_mask(vocabulary, documents, is_toxic)
    id_to_word = vocabulary.to_numpy(zero_copy_only=False)
    toxic_texts, non_toxic_texts = [], []
    for word_ids, is_toxic_doc in zip(documents, is_toxic):
        if is_toxic_doc:
            toxic_texts.append(
                b" %b " % b" \0 ".join(id_to_word[word_ids[is_toxic_word[word_ids]]])
            )
        else:
            non_toxic_texts.append(
                b" %b " % b" ".join(id_to_word[word_ids[~is_toxic_word[word_ids]]])
            )
    return toxic_texts, non_toxic_texts


def _toxic_word_mask(
    vocabulary: pa.Array, documents: list[np.ndarray], is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the vocabulary words that start with a stem predictive of toxic documents.

    Stems are selected greedily by descending G-test statistic, and only if they occur in enough documents
    that are not yet fully covered. This excludes the many benign words of a toxic document that happens
    to have near-duplicates.
    """
    is_toxic_word = np.zeros(len(vocabulary), bool)
    documents = [distinct_counts(word_ids)[0] for word_ids in documents]
    doc_sizes = np.array([len(word_ids) for word_ids in documents], np.int64)
    toxic_fraction = doc_sizes[is_toxic].sum() / max(doc_sizes.sum(), 1)
    if toxic_fraction in (0, 1):
        return is_toxic_word

    terminated_words = pa.array(
        [word + b" " for word in vocabulary.to_pylist()], pa.binary()
    )
    candidates = []
    for length in _STEM_LENGTHS:
        word_to_stem = (
            pc.binary_slice(terminated_words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        stems_by_doc = [
            distinct_counts(word_to_stem[word_ids])[0] for word_ids in documents
        ]
        doc_idx, stem_ids = parent_indices(
            np.array([len(stems) for stems in stems_by_doc])
        ), np.concatenate(stems_by_doc)
        doc_freq = np.bincount(stem_ids)
        toxic_freq = np.bincount(stem_ids, is_toxic[doc_idx])
        class_counts = [
            (toxic_freq, doc_freq * toxic_fraction),
            (doc_freq - toxic_freq, doc_freq * (1 - toxic_fraction)),
        ]
        g_statistic = 2 * sum(
            observed * np.log(np.maximum(observed, 1) / expected)
            for observed, expected in class_counts
        )
        is_predictive = (g_statistic >= _MIN_EVIDENCE) & (
            toxic_freq / toxic_fraction
            >= _MIN_RATE_RATIO * (doc_freq - toxic_freq) / (1 - toxic_fraction)
        )
        candidate_idx = np.flatnonzero(is_predictive[stem_ids] & is_toxic[doc_idx])
        candidates += [
            (
                g_statistic[stem_id],
                length,
                doc_idx[candidate_idx[group_idx]],
                word_to_stem,
                stem_id,
            )
            for stem_id, group_idx in iter_groups(stem_ids[candidate_idx])
        ]

    coverage = np.zeros(len(is_toxic), int)
    for _, _, stem_docs, word_to_stem, stem_id in sorted(
        candidates, key=lambda candidate: candidate[:2], reverse=True
    ):
        if (
            coverage[stem_docs] < _MARKS_PER_DOCUMENT
        ).sum() >= _MIN_NEW_DOCUMENTS and not is_toxic_word[
            word_to_stem == stem_id
        ].all():
            coverage[stem_docs] += 1
            is_toxic_word |= word_to_stem == stem_id
    return is_toxic_word


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated samples if there are too few."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=64, d=6, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size].ljust(8, b"\0")


def _build_gain_cache(toxic_dict: bytes, non_toxic_dict: bytes) -> WordCache:
    compress_toxic = _build_compressor(toxic_dict).compress
    compress_non_toxic = _build_compressor(non_toxic_dict).compress

    def compute_gains(words: list[bytes]) -> list[int]:
        windows = (b" %b %b" % (word, _WINDOW_PADDING) for word in words)
        return [
            len(compress_non_toxic(window)) - len(compress_toxic(window))
            for window in windows
        ]

    return WordCache(compute_gains, pa.int32())


def _build_compressor(dict_content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses only the dictionary's matches, since byte frequencies reflect language, not toxicity."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=64,
        dict_size=len(dict_content),
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _features(
    documents: pa.Array, gain_cache: WordCache, chunk_bytes: int
) -> np.ndarray:
    """Build the feature matrix, with one row per document.

    The columns are an intercept, the word count and, for each gain threshold, the maximum number of
    windows in any one passage that reach it. Counts are log-scaled.
    """
    feature_chunks = [
        _chunk_features(words, gain_cache)
        for words in _words_by_chunk(documents, chunk_bytes)
    ]
    return np.vstack([np.zeros((0, 2 + len(GAIN_THRESHOLDS))), *feature_chunks])


def _chunk_features(words: TokenizedWords, gain_cache: WordCache) -> np.ndarray:
    vocabulary, word_ids = words.encode()
    gains = gain_cache(vocabulary).to_numpy()[word_ids]
    columns = [np.ones(len(words.counts)), np.log1p(words.counts)]
    for threshold in GAIN_THRESHOLDS:
        hits = np.flatnonzero(gains >= threshold)
        doc_idx = np.searchsorted(words.bounds, hits, side="right") - 1
        passage_stops = np.minimum(hits + PASSAGE_WORDS, words.bounds[doc_idx + 1])
        max_passage_hits = np.zeros_like(words.counts)
        np.maximum.at(
            max_passage_hits,
            doc_idx,
            np.searchsorted(hits, passage_stops) - np.arange(len(hits)),
        )
        columns.append(np.log1p(max_passage_hits))
    return np.column_stack(columns)


def _fit_calibration(
    features: np.ndarray, is_toxic: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Fit ridge logistic regression weights, adding the empty text as a non-toxic example so a solution always exists."""
    class_sizes = np.maximum([(~is_toxic).sum(), is_toxic.sum()], 1)
    class_weights = np.array([1 - toxic_rate, toxic_rate]) * len(is_toxic) / class_sizes
    identity = np.eye(features.shape[1])
    design_matrix = np.vstack([features, identity[0]])
    targets = np.append(is_toxic, False)
    sample_weights = np.append(class_weights[is_toxic.astype(int)], 1.0)
    weights = np.zeros(len(identity))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (sample_weights * probs * (1 - probs))
        ) @ design_matrix + _RIDGE * identity
        weights -= np.linalg.solve(
            hessian,
            design_matrix.T @ (sample_weights * (probs - targets)) + _RIDGE * weights,
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
