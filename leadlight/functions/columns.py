"""General-purpose column expression helpers."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    from_json,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a ``Column``. Expressions are returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a literal from a list or dict of any size, passing it to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), data_type)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def map_values(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up values in a static mapping. Nulls and unmapped values return ``default``."""
    lookup_map = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    mapped_value = try_element_at(lookup_map, as_column(value))
    return mapped_value if default is None else coalesce(mapped_value, lit(default))


def stack_rows(rows: Sequence[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per entry of ``rows``, which maps column names to expressions or literals."""
    return inline(
        array(
            *[
                struct(*[lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )
