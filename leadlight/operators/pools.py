"""Value pools of names, locations, companies and contact details for populating synthetic tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, lit, nullif, upper, when

from leadlight.functions.draws import DEFAULT_SEED, Draws
from leadlight.functions.identities import (
    fake_address,
    fake_email,
    fake_partnership,
    fake_phone,
)
from leadlight.functions.text import WHITESPACE_CHARS
from leadlight.operators.cleaning import union_all
from leadlight.operators.encoding import index_distinct_values
from leadlight.operators.sampling import sample_pools

# The number of entries in each pool. The states pool instead contains each listed state once.
POOL_SIZES = {
    "first_names": 10_000,
    "last_names": 10_000,
    "cities": 5_000,
    "companies": 10_000,
    "emails": 10_000,
    "phones": 10_000,
    "street_addresses": 5_000,
}
# Maps each string column of the customer file to the pool it is sampled from.
CUSTOMER_POOLS = {
    "first_name": "first_names",
    "last_name": "last_names",
    "email": "emails",
    "phone": "phones",
    "city": "cities",
    "state": "states",
}
_WORD_LIST_COLUMNS = ("first_name", "last_name", "city")
_POOL_GENERATORS = {
    "companies": fake_partnership,
    "emails": fake_email,
    "phones": partial(fake_phone, separator="-"),
    "street_addresses": fake_address,
}


def build_pools(
    word_lists: DataFrame,
    sizes: Mapping[str, int] = POOL_SIZES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build all eight pools as ``pool``, 0-based ``pool_index`` and ``pool_value``. ``sizes`` may be a partial override.

    The columns ``first_name``, ``last_name``, ``city`` and ``state`` of ``word_lists`` hold the source lists. Their
    distinct trimmed values are sampled uniformly with replacement, except states, which appear once each.
    An empty list produces no pool.
    """
    sizes, rng = POOL_SIZES | dict(sizes), Draws("pool_index", seed)
    trimmed_exprs = {
        name: nullif(btrim(name, lit(WHITESPACE_CHARS)), lit(""))
        for name in (*_WORD_LIST_COLUMNS, "state")
    }
    words_df = word_lists.select(
        *[
            trimmed_exprs[name].alias(CUSTOMER_POOLS[name])
            for name in _WORD_LIST_COLUMNS
        ]
    )
    entries_df = sample_pools(
        word_lists.sparkSession.range(max(sizes.values())).toDF("pool_index"),
        words_df,
        rng,
    )
    entries_df = entries_df.withColumns(
        {
            name: generator(rng.about(name))
            for name, generator in _POOL_GENERATORS.items()
        }
    )
    truncated_df = entries_df.withColumns(
        {
            name: when(col("pool_index") < size, col(name))
            for name, size in sizes.items()
        }
    )
    states_df = index_distinct_values(
        word_lists.select(upper(trimmed_exprs["state"]).alias("pool_value")),
        "pool_value",
        "place",
    )
    states_df = states_df.selectExpr(
        "'states' AS pool", "place - 1L AS pool_index", "pool_value"
    )
    return union_all(
        [
            states_df,
            truncated_df.unpivot(
                "pool_index", list(sizes), "pool", "pool_value"
            ).dropna(),
        ]
    )


def with_pooled_details(
    customers: DataFrame, pools: DataFrame, rng: Draws
) -> DataFrame:
    """Add the six string columns of the customer file, each sampled from its pool."""
    pool_exprs = [
        when(col("pool") == pool, col("pool_value")).alias(name)
        for name, pool in CUSTOMER_POOLS.items()
    ]
    return sample_pools(customers, pools.select(*pool_exprs), rng)
