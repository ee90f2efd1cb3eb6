"""Generate a labelled synthetic table from a column specification."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from leadlight.functions.columns import map_values
from leadlight.functions.draws import DEFAULT_SEED, Draws
from leadlight.functions.identities import GENERATORS
from leadlight.operators.binning import ColumnRange, compute_column_ranges
from leadlight.operators.faults import inject_row_nulls
from leadlight.operators.latent import (
    ROW_ID_COL,
    generate_classification_table,
    feature_names,
)
from leadlight.tasks import EVENT_LABELS

LABEL, EVENT_LABEL = "label", "event_label"
# A key of identities.GENERATORS, or a custom function with the same signature.
Generator = str | Callable[[Draws], Column]


@dataclass(frozen=True)
class TableSpec:
    """Schema, generation settings and output options for a synthetic table.

    ``identity`` columns are generated per row and carry no signal. A ``numeric`` column takes integer
    values from its lower bound (inclusive) to its upper bound (exclusive). A ``categorical`` column takes
    the listed labels, or ``category_count`` labels from a generator. ``weights`` holds the proportion
    of each class, and ``missing_share`` is the fraction of rows that have one value set to null.
    """

    rows: int
    weights: Sequence[float] = (0.5, 0.5)
    label_noise: float = 0.0
    separation: float = 1.0
    identity: Mapping[str, Generator] = field(default_factory=dict)
    numeric: Mapping[str, Sequence[int]] = field(default_factory=dict)
    categorical: Mapping[str, Generator | Sequence[str]] = field(default_factory=dict)
    category_count: int = 10
    missing_share: float = 0.0
    class_names: Sequence[str] = tuple(EVENT_LABELS.values())
    seed: int = DEFAULT_SEED
    name: str = "events"
    output_dir: str | None = None
    model_report: bool = False

    def __post_init__(self) -> None:
        names = [ROW_ID_COL, LABEL, EVENT_LABEL, *self.columns]
        if len({name.lower() for name in names}) < len(names):
            raise ValueError(
                f"column names must differ from each other and from {ROW_ID_COL}, {LABEL} and {EVENT_LABEL}"
            )
        generator_names = {
            value
            for value in [*self.identity.values(), *self.categorical.values()]
            if isinstance(value, str)
        }
        if unknown := sorted(generator_names - set(GENERATORS)):
            raise ValueError(
                f"unknown generators {unknown}; choose from {sorted(GENERATORS)}"
            )
        if self.model_report and len(self.weights) != 2:
            raise ValueError("a model report needs exactly two classes")

    @property
    def columns(self) -> list[str]:
        """The names of the specified columns."""
        return [*self.numeric, *self.categorical, *self.identity]


def build_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Build a table with ``row_id``, the specified columns, the class name ``event_label`` and the numeric ``label``.

    Every numeric and categorical column is an informative latent feature discretized into equal-width bins.
    """
    latent_cols = feature_names(len(spec.numeric) + len(spec.categorical))
    latent_df = generate_classification_table(
        spark,
        spec.rows,
        len(latent_cols),
        spec.weights,
        None,
        spec.label_noise,
        spec.separation,
        spec.seed,
    )
    ranges = dict(zip(spec.columns, compute_column_ranges(latent_df, *latent_cols)))
    rng = Draws(ROW_ID_COL, spec.seed)
    columns: dict[str, Column] = {}
    for name, (low, high) in spec.numeric.items():
        columns[name] = ranges[name].to_int_range(low, high - 1).cast("double")
    for name, labels in spec.categorical.items():
        columns[name] = _map_to_category(
            ranges[name], labels, spec.category_count, rng.about(name)
        )
    for name, generator in spec.identity.items():
        columns[name] = _generate_column(generator, rng.about(name))
    columns[EVENT_LABEL] = map_values(LABEL, dict(enumerate(spec.class_names)))
    df = latent_df.select(
        ROW_ID_COL, *[column.alias(name) for name, column in columns.items()], LABEL
    )
    return inject_row_nulls(df, rng, spec.columns, spec.missing_share).drop(
        "nulled_column"
    )


def _generate_column(generator: Generator, rng: Draws) -> Column:
    return (GENERATORS[generator] if isinstance(generator, str) else generator)(rng)


def _map_to_category(
    column_range: ColumnRange,
    labels: Generator | Sequence[str],
    num_bins: int,
    rng: Draws,
) -> Column:
    """Map each value to the label of its bin. A generator is keyed by the bin, so each bin has one label."""
    if isinstance(labels, str) or callable(labels):
        return _generate_column(labels, rng.keyed_by(column_range.bin(num_bins)))
    return column_range.to_categories(labels)
