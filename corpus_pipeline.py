"""Corpus preparation pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All stages except the last return the
``documents`` schema, and each stage's output is checkpointed to Parquet before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from leadlight.llm.corpus import checkpoint_to_storage
from leadlight.llm.decontamination import drop_contaminated
from leadlight.llm.near_dedup import drop_near_duplicates
from leadlight.llm.packing import pack_documents
from leadlight.llm.queries import (
    END_OF_DOCUMENT,
    default_tokenizer,
    read_corpus_table,
    toxicity_model,
)
from leadlight.llm.substring_dedup import drop_repeated_passages
from leadlight.llm.toxicity import drop_toxic
from leadlight.sources.scratch import drop_stored_tables, temporary_tables


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Null, empty and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word span that occurs more than once, and drop documents that become empty.

    ``n_chars`` is recomputed if the column exists. Rows with null text are kept with their original ``n_chars``.
    """
    deduped_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into 4,096-token sequences. Null text yields a single end token."""
    return pack_documents(docs, default_tokenizer(), END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES:
        with temporary_tables(spark) as retain_table:
            docs = retain_table(checkpoint_to_storage(stage(spark, docs, sf_dir)))
        drop_stored_tables(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs
