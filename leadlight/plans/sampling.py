"""Jobs that shuffle and split tables. Results are deterministic for a given seed and input on any cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from leadlight.functions.draws import DEFAULT_SEED, Draws
from leadlight.operators import sampling
from leadlight.operators.sampling import ROW_KEY_COL
from leadlight.sources.scratch import folder_or_scratch, store
from leadlight.sources.sinks import write_csvs
from leadlight.sources.tables import read_table
from leadlight.tasks import FRAUD, FRAUD_EVENTS, LOAN_BOOK, LOAN_DEFAULT


def shuffle_rows(
    spark: SparkSession,
    input_dir: str,
    table: str = "bank_products",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row of a table with its position in a random order. Duplicate rows are shuffled independently."""
    rng = Draws(ROW_KEY_COL, seed)
    keyed_df = sampling.with_row_key(read_table(spark, input_dir, table), rng)
    return sampling.shuffle_rows(keyed_df, rng).drop(ROW_KEY_COL)


def train_eval_split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    eval_share: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the labelled loans into a task to hand out: ``train.csv``, ``eval.csv`` and ``answer_key.csv``."""
    task = LOAN_DEFAULT
    loans_df = read_table(spark, input_dir, LOAN_BOOK.name).filter(
        isnotnull(task.label_column)
    )
    target_cols = [task.amount_column, task.label_column]
    split_df = store(
        sampling.assign_train_eval(
            loans_df, task.id_column, target_cols, eval_share, seed
        )
    )
    write_csvs(
        spark,
        folder_or_scratch(spark, output_dir),
        sampling.build_task_split(split_df)._asdict(),
    )
    return split_df


def three_way_split(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled transactions to an exact 80/10/10 train/validation/test split."""
    id_col = FRAUD.id_column
    label_col = FRAUD.label_column
    labelled_df = (
        read_table(spark, input_dir, FRAUD_EVENTS.name)
        .filter(isnotnull(label_col))
        .select(id_col, label_col)
        .distinct()
    )
    return sampling.three_way_split(labelled_df, id_col, seed=seed).select(
        id_col, "split", label_col
    )
