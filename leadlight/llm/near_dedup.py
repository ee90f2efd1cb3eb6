"""Near-duplicate detection with DartMinHash and LSH banding.

Each text is represented as a multiset of lowercased word shingles, weighted by frequency. Two texts
match if their signatures share an LSH band and their exact weighted Jaccard similarity meets the
threshold. A cluster is a connected component of the match graph.

The algorithm avoids all-pairs comparison within LSH buckets without capping bucket size:

1. Exact duplicates are collapsed into a single node before any join.
2. Each bucket member is compared with the bucket's most central member, which resolves a group of
   near duplicates in linear time.
3. If a bucket still spans several clusters (e.g. unrelated documents share a passage), an exact
   prefix filter on its members' rarest shingles finds all remaining matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from leadlight.llm.arrays import (
    combine_hashes,
    distinct_counts,
    ngram_hashes,
    parent_indices,
    concat_ranges,
)
from leadlight.llm.components import connected_components, map_to_components
from leadlight.llm.corpus import (
    ColumnBatch,
    unique_column_name,
    skew_join_aggregate,
    shuffle_join,
    select_keyed_texts,
    to_list_array,
    map_chunks,
    bloom_might_contain,
    row_key,
    checkpoint_to_storage,
)
from leadlight.llm.darts import dart_minhash_signatures
from leadlight.llm.words import TokenizedWords, lower_case
from leadlight.sources.scratch import temporary_tables

# The document's index within its chunk and the shingle hash are packed into one 64-bit sort key.
_SHINGLE_BITS = np.uint64(48)
_CHUNK_BYTES = 1 << 20
_JACCARD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching parameters. The default LSH settings miss 1 in 20,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its cluster) and ``class_size`` (cluster row count).

    A text shorter than the shingle size is treated as a single shingle. Null, empty and blank texts
    form one cluster. Identical rows are treated like any other duplicates. ``class_id`` is null only
    if every id in the cluster is null.
    """
    return _build_clusters(docs, config).select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per cluster, keeping a row with the smallest id and all its columns."""
    key_col = unique_column_name(docs, "row_key")
    representatives = _build_clusters(docs, config).filter(
        col("row_key") == col("keeper")
    )
    retained_keys = checkpoint_to_storage(
        representatives.select(col("row_key").alias(key_col)).distinct()
    )
    return shuffle_join(
        docs.withColumn(key_col, row_key(docs)).dropDuplicates([key_col]),
        retained_keys,
        key_col,
        "semi",
    ).drop(key_col)


def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key and id with its cluster's id, size and representative row key (``keeper``)."""
    with temporary_tables(docs.sparkSession) as retain:
        labelled = retain(
            checkpoint_to_storage(
                _assign_cluster_labels(select_keyed_texts(docs), config)
            )
        )
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "row_key"))
    clusters = labelled.groupBy("node").agg(
        representative["doc_id"].alias("class_id"),
        representative["row_key"].alias("keeper"),
        count("*").alias("class_size"),
    )
    return skew_join_aggregate(labelled, clusters, "node")


def _assign_cluster_labels(corpus: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key and id with its cluster label in ``node``."""
    hashed_rows = checkpoint_to_storage(_compute_lsh_bands(corpus, config))
    distinct_texts = hashed_rows.groupBy("digest").agg(
        F.min("row_key").alias("row_key"), first("bands").alias("bands")
    )
    # Sort first so that node ids are deterministic across task retries.
    nodes = checkpoint_to_storage(
        distinct_texts.sortWithinPartitions("digest").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    bucket_members = _find_colliding_buckets(nodes)
    candidate_keys = checkpoint_to_storage(
        shuffle_join(nodes, bucket_members, "node", "semi").select("row_key", "node")
    )
    candidate_rows = shuffle_join(
        corpus.filter(bloom_might_contain(candidate_keys, "row_key")),
        candidate_keys,
        "row_key",
    )
    node_texts = checkpoint_to_storage(
        candidate_rows.dropDuplicates(["row_key"]).select("node", "text")
    )
    initial_components = connected_components(
        _verify_pairs(_pair_with_bucket_centres(bucket_members), node_texts, config)
    )
    extra_edges = _verify_pairs(
        _find_remaining_candidates(
            bucket_members, initial_components, node_texts, config
        ),
        node_texts,
        config,
    )
    merged_components = connected_components(
        map_to_components(
            map_to_components(extra_edges, "one", initial_components),
            "other",
            initial_components,
        )
    )

    components = map_to_components(
        map_to_components(nodes.select("digest", "node"), "node", initial_components),
        "node",
        merged_components,
    )
    return shuffle_join(hashed_rows, components, "digest").select(
        "row_key", "doc_id", "node"
    )


def _compute_lsh_bands(corpus: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each row's text with its digest and LSH band keys."""

    def compute_band_keys(chunk: pa.RecordBatch) -> ColumnBatch:
        shingle_counts = _count_shingles(
            chunk["text"].to_pylist(), config.shingle_words
        )
        signatures = dart_minhash_signatures(
            *shingle_counts, len(chunk), config.bands * config.band_size
        )
        band_keys = np.zeros(len(chunk) * config.bands, np.uint64)
        for minhashes in signatures.reshape(-1, config.band_size).T:
            band_keys = combine_hashes(band_keys, minhashes)
        bands = to_list_array(
            band_keys.view(np.int64), np.full(len(chunk), config.bands)
        )
        return {
            "row_key": chunk["row_key"],
            "doc_id": chunk["doc_id"],
            "digest": chunk["digest"],
            "bands": bands,
        }

    with_digest = corpus.withColumn("digest", unhex(sha2("text", 256).substr(1, 32)))
    return map_chunks(
        with_digest,
        compute_band_keys,
        "row_key binary, doc_id long, digest binary, bands array<long>",
        _CHUNK_BYTES,
    )


def _find_colliding_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``band``, ``node`` and ``bucket_size`` for each member of a bucket with more than one text."""
    entries = nodes.select(explode("bands").alias("band"), "node")
    bucket_sizes = (
        entries.groupBy("band")
        .agg(count("*").alias("bucket_size"))
        .filter(col("bucket_size") > 1)
    )
    return checkpoint_to_storage(skew_join_aggregate(entries, bucket_sizes, "band"))


def _pair_with_bucket_centres(bucket_members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre, the member with the largest total bucket size across all bands."""
    collision_counts = bucket_members.groupBy("node").agg(
        F.sum("bucket_size").alias("meetings")
    )
    centre_node = F.max(struct("meetings", "node"))["node"]
    centres = (
        shuffle_join(bucket_members, collision_counts, "node")
        .groupBy("band")
        .agg(centre_node.alias("other"))
    )
    pairs = skew_join_aggregate(bucket_members, centres, "band").select(
        col("node").alias("one"), "other"
    )
    return pairs.filter(col("one") != col("other")).distinct()


def _find_remaining_candidates(
    bucket_members: DataFrame,
    components: DataFrame,
    node_texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return cross-component candidate pairs among the members of buckets that span several components."""
    large_buckets = bucket_members.filter(col("bucket_size") > 2).withColumn(
        "component", col("node")
    )
    large_buckets = map_to_components(large_buckets, "component", components)
    mixed_buckets = (
        large_buckets.groupBy("band")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved_nodes = (
        skew_join_aggregate(large_buckets, mixed_buckets, "band")
        .select("node", "component")
        .distinct()
    )
    prefix_index = _build_prefix_index(
        shuffle_join(node_texts, unresolved_nodes, "node"), config
    )

    component_stats = prefix_index.groupBy("token", "component").agg(
        count("*").alias("texts"), F.min("size").alias("smallest")
    )
    token_stats = component_stats.groupBy("token").agg(
        F.max(struct("texts", "component"))["component"].alias("largest_component"),
        F.min("smallest").alias("smallest"),
        count("*").alias("components"),
    )
    shared_entries = skew_join_aggregate(
        prefix_index, token_stats.filter(col("components") > 1), "token"
    )
    eligible_entries = checkpoint_to_storage(
        shared_entries.filter(col("reach") >= col("smallest"))
    )
    # Every cross-component pair has a text outside the token's largest component, so excluding that
    # component from the left side loses no candidates and avoids joining it with itself.
    left = eligible_entries.filter(col("component") != col("largest_component")).alias(
        "a"
    )
    right = eligible_entries.alias("b")
    join_condition = expr(
        "a.token = b.token AND a.component != b.component AND a.size <= b.reach AND b.size <= a.reach"
    )
    pair_cols = [
        least("a.node", "b.node").alias("one"),
        greatest("a.node", "b.node").alias("other"),
    ]
    return shuffle_join(left, right, join_condition).select(*pair_cols).distinct()


def _build_prefix_index(
    unresolved_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Index each text's prefix: tokens that could be the rarest it shares with a match (Xiao et al., 2008).

    ``reach`` is the maximum size of a text that could still meet the threshold using only this token
    and the more frequent ones after it. Texts with too many tokens found in no other text are omitted.
    """

    def tokenize(chunk: pa.RecordBatch) -> ColumnBatch:
        tokens, sizes = _expand_shingle_tokens(
            chunk["text"].to_pylist(), config.shingle_words
        )
        return {
            "node": chunk["node"],
            "component": chunk["component"],
            "tokens": to_list_array(tokens.view(np.int64), sizes),
        }

    token_sets = checkpoint_to_storage(
        map_chunks(
            unresolved_texts,
            tokenize,
            "node long, component long, tokens array<long>",
            _CHUNK_BYTES,
        )
    )
    postings = token_sets.select("node", explode("tokens").alias("token"))
    shared_tokens = postings.groupBy("token").count().filter(col("count") > 1)
    by_frequency_desc = sort_array(collect_list(struct("count", "token")), asc=False)[
        "token"
    ]
    sorted_tokens = (
        skew_join_aggregate(postings, shared_tokens, "token")
        .groupBy("node")
        .agg(by_frequency_desc.alias("shared"))
    )
    with_sizes = shuffle_join(
        sorted_tokens,
        token_sets.select("node", "component", size("tokens").alias("size")),
        "node",
    )
    entries = with_sizes.select(
        "node", "component", "size", posexplode("shared").alias("commoner", "token")
    )
    max_overlap = col("commoner") + 1 + _JACCARD_TOLERANCE
    max_match_size = max_overlap * (1 + 1 / config.threshold) - col("size")
    in_prefix = max_overlap >= config.threshold * col("size")
    return checkpoint_to_storage(
        entries.filter(in_prefix).withColumn("reach", max_match_size).drop("commoner")
    )


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact weighted Jaccard similarity meets the threshold."""

    def verify_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        left_sets, right_sets = (
            _build_token_sets(chunk[text_col], config.shingle_words)
            for text_col in ("text", "other_text")
        )
        intersection_sizes = np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in zip(left_sets, right_sets)
            ]
        )
        union_sizes = (
            np.array(
                [len(left) + len(right) for left, right in zip(left_sets, right_sets)]
            )
            - intersection_sizes
        )
        matches = chunk.filter(
            intersection_sizes + _JACCARD_TOLERANCE >= config.threshold * union_sizes
        )
        return {"one": matches["one"], "other": matches["other"]}

    left_texts = node_texts.toDF("one", "text")
    right_texts = node_texts.toDF("other", "other_text")
    text_pairs = shuffle_join(
        shuffle_join(pairs, left_texts, "one"), right_texts, "other"
    )
    return checkpoint_to_storage(
        map_chunks(text_pairs, verify_chunk, "one long, other long", _CHUNK_BYTES)
    )


def _count_shingles(
    documents: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, hash and count of each distinct shingle in each document."""
    words = TokenizedWords(lower_case(documents))
    # Zero-pad each document so that shingles never cross documents and short texts still yield one shingle.
    doc_starts = words.bounds[:-1] + shingle_words * np.arange(len(documents))
    padded = np.zeros(words.bounds[-1] + shingle_words * len(documents), np.uint64)
    padded[concat_ranges(doc_starts, words.counts)] = words.hashes()
    shingles_per_doc = np.maximum(words.counts - shingle_words + 1, 1)
    hashes = ngram_hashes(padded, shingle_words)[
        concat_ranges(doc_starts, shingles_per_doc)
    ] >> (np.uint64(64) - _SHINGLE_BITS)
    keys, counts = distinct_counts(
        parent_indices(shingles_per_doc).view(np.uint64) << _SHINGLE_BITS | hashes
    )
    doc_idx = keys >> _SHINGLE_BITS
    return doc_idx.view(np.int64), keys ^ (doc_idx << _SHINGLE_BITS), counts


def _expand_shingle_tokens(
    documents: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each shingle multiset into a set with one token per occurrence; return the tokens and set sizes."""
    doc_idx, hashes, counts = _count_shingles(documents, shingle_words)
    return combine_hashes(
        np.repeat(hashes, counts), concat_ranges(0, counts)
    ), np.bincount(doc_idx, counts).astype(np.int64)


def _build_token_sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's token set, tokenizing distinct texts only once because bucket centres repeat often."""
    encoded = column.dictionary_encode()
    tokens, sizes = _expand_shingle_tokens(
        encoded.dictionary.to_pylist(), shingle_words
    )
    token_sets = np.split(tokens, np.cumsum(sizes)[:-1])
    return [token_sets[index] for index in encoded.indices.to_numpy()]
