"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate prefix lengths for grouping keys into ranges. The last one covers the whole key.
_PREFIX_LENGTHS = [0, 2, 4, 6, 8, 10, 12, 14, 16, 18, 20, 24, 32, 2**31 - 1]


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a shuffle. A
    plain join to an aggregate reuses the aggregate's partitioning, which prevents that optimization; the null-safe
    condition forces a separate shuffle on each side. A small side is still broadcast based on its runtime size.
    """
    key_aliases = {key: f"_key_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def pack_struct(df: DataFrame, key: str, struct_name: str, *columns: str) -> DataFrame:
    """Select ``key`` and pack ``columns`` into a struct. After an outer join, a null struct means no match."""
    return df.select(key, F.struct(*columns).alias(struct_name))


def build_key_range_filter(df: DataFrame, key: str, max_ranges: int = 48) -> Column:
    """Build a predicate of up to roughly ``max_ranges`` ranges covering every non-null string ``key`` in ``df``.

    Unlike a join, the predicate can be pushed down to a scan. Keys are grouped by the longest prefix that stays
    within the limit, so a few keys get one range each, while a day's sequential ids collapse into a single range.
    """
    keys = df.select(key).dropna()
    key_col = F.col(key)
    by_length = keys.withColumn("_length", F.explode(F.lit(_PREFIX_LENGTHS))).groupBy(
        "_length"
    )
    cardinalities = by_length.agg(
        F.approx_count_distinct(F.left(key_col, F.col("_length")), 0.1)
    ).collect()
    prefix_length = max(
        (
            prefix_length
            for prefix_length, count in cardinalities
            if count <= max_ranges
        ),
        default=0,
    )
    bounds = (
        keys.groupBy(F.left(key_col, F.lit(prefix_length)))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    predicates = [
        key_col == low if low == high else key_col.between(low, high)
        for _, low, high in bounds
    ]
    return reduce(or_, predicates, F.lit(False))
