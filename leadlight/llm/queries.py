"""Jobs that run each corpus operator on the tables in an input folder and reduce large outputs to digests.

The folder contains the Parquet tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    raise_error,
    regexp_replace,
    sha1,
    sha2,
    size,
    sort_array,
    trim,
    when,
)

from leadlight.llm.corpus import checkpoint_to_storage
from leadlight.llm.decontamination import find_contamination
from leadlight.llm.licenses import scan_licenses
from leadlight.llm.near_dedup import cluster_near_duplicates
from leadlight.llm.neighbours import nearest_neighbours
from leadlight.llm.packing import pack_documents
from leadlight.llm.pitman_yor import score_documents
from leadlight.llm.substring_dedup import remove_repeated_words
from leadlight.llm.suffix_dedup import remove_repeated_bytes
from leadlight.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from leadlight.llm.warc import read_archives, write_archives
from leadlight.sources import files
from leadlight.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table using its stored schema."""
    return spark.read.parquet(
        files.literal_path(files.child(folder, f"{name}.parquet"))
    )


def default_tokenizer() -> str:
    """Return the path of the tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours, by inner product, of each vector with an id divisible by 20."""
    embeddings_df = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter(col("vec_id") % 20 == 0), embeddings_df, count=20
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document contaminated by a benchmark item, with the item and the amount of overlap."""
    return find_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remaining text."""
    return remove_repeated_bytes(
        read_corpus_table(spark, folder, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's explicit license mentions (the base matches) and list all licenses it matches."""
    return scan_licenses(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment's position and token id checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    return pack_documents(
        docs, tokenizer_file or default_tokenizer(), END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a language model trained on six of seven folds."""
    return score_documents(
        read_corpus_table(spark, folder, "documents"), training=_assign_fold(7) != 2
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word sequences and return per-document removal counts and a digest of the remaining words."""
    # Match every whitespace run except a single space, which is the common case and needs no replacement.
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    return remove_repeated_words(
        read_corpus_table(spark, folder, "documents"), min_words=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return a summary of each page's record.

    Revisit records resolve to the payload of the response they refer to. A corrupt record fails the job.
    """
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, folder, "pages"), archive_dir)
    payload = when(col("error").isNull(), col("payload")).otherwise(
        raise_error(col("error"))
    )
    payload_stats = [
        length(payload).cast("long").alias("payload_bytes"),
        sha1(payload).alias("payload_digest"),
    ]
    payload_record_id = coalesce("refers_to", "record_id").alias("holder")
    records_df = checkpoint_to_storage(
        read_archives(spark, archive_dir).select(
            "page_id", "record_type", payload_record_id, *payload_stats
        )
    )
    responses_df = records_df.filter(col("record_type") == "response")
    originals_df = responses_df.select(
        "holder", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    revisits_df = records_df.filter(col("record_type") == "revisit").select(
        "page_id", "record_type", "holder"
    )
    resolved_df = responses_df.unionByName(
        revisits_df.join(originals_df, "holder", "left"), allowMissingColumns=True
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a weighted Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    scores_df = score_toxicity(
        read_corpus_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return scores_df.select(
        "doc_id",
        coalesce(_assign_fold(5) == 0, lit(True)).alias("held_out"),
        "score",
        "predicted",
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on four of five folds of the labelled documents."""
    train_labels_df = read_corpus_table(spark, folder, "labels").filter(
        _assign_fold(5) != 0
    )
    return fit_toxicity(read_corpus_table(spark, folder, "documents"), train_labels_df)


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. A null id gets a null fold and is excluded from training."""
    return crc32(col("doc_id").cast("string")) % num_folds
