"""Row numbers, running totals and quantiles that avoid single-task sorts of a table or group.

A plain window sorts each group in a single task. These operators split the sort order into ranges,
process the ranges in parallel, and propagate only one summary row per range to the next.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rankcast.functions.joins import lookup_join
from rankcast.schemas import INT, LONG, schema
from rankcast.sources.scratch import materialize
from rankcast.sources.tables import create_local_df

# Buckets per factor of e. Ranks up to a million span 900 coarse buckets, the widest of which covers
# 16,000 integers. Fine buckets are for ratios, which can be arbitrarily dense.
_COARSE_RESOLUTION = 64
_FINE_RESOLUTION = 2_048


def log_bucket(value: Column | str, resolution: int = _COARSE_RESOLUTION) -> Column:
    """Return a bucket id that is non-decreasing in ``value``. Log-scaled, as ranks have a long tail."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], weight: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer ``weight``. ``order_by`` must have no ties."""
    # Range boundaries are sampled, so materialize the partition ids before anything depends on them.
    range_partitioned = df.repartitionByRange(*order_by)
    with_partition_id = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    # Collects only one row per shuffle partition.
    totals = dict(
        sorted(with_partition_id.groupBy("_slice").agg(F.sum(weight)).collect())
    )
    offsets = create_local_df(
        df.sparkSession,
        zip(totals, accumulate(totals.values(), initial=0), strict=False),
        schema(_slice=INT, _offset=LONG),
    )
    partition_cumsum = F.sum(weight).over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return with_partition_id.join(F.broadcast(offsets), "_slice").select(
        *df.columns, (F.col("_offset") + partition_cumsum).alias(output_col)
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` must have no ties."""
    return with_running_total(df, order_by, F.lit(1), output_col).withColumn(
        output_col, F.col(output_col) + (start - 1)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number as ``place``.

    Spark applies this limit in every task before the shuffle, so large groups don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace columns with their cumulative aggregate within each group, ordered by ``order_col``.

    ``df`` must be unique on ``keys`` and a non-null ``order_col``. ``aggregates`` maps a column to a
    function that can be reapplied to its own partial results, such as ``F.sum`` or ``F.min``.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window) for name, agg_func in aggregates.items()
        }

    bucketed = df.withColumn("_band", log_bucket(order_col))
    bucket_window = Window.partitionBy(*keys).orderBy("_band")
    prefix_aggregates = (
        bucketed.groupBy(*keys, "_band")
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregates.items()])
        .withColumns(
            aggregate_over(bucket_window.rowsBetween(Window.unboundedPreceding, -1))
        )
    )
    # A prefix aggregate row has a null order column, so it sorts first in its bucket.
    return (
        bucketed.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                Window.partitionBy(*keys, "_band").orderBy(F.asc_nulls_first(order_col))
            )
        )
        .filter(F.col(order_col).isNotNull())
        .drop("_band")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``row_count``, the named quantiles of ``value_col`` and the named ``sums`` per group.

    Quantile q is the value at position ``q * (row_count - 1)``, interpolated linearly. Rows with a
    null value are ignored. A histogram locates the narrow buckets that contain these positions, and
    only the distinct values in those buckets are sorted.
    """
    sums = {"row_count": F.lit(1), **(sums or {})}
    value_counts = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
        .withColumn("_band", log_bucket(value_col, _FINE_RESOLUTION))
    )
    positions = {name: (F.col("row_count") - 1) * q for name, q in quantiles.items()}
    buckets = _find_quantile_buckets(
        value_counts, keys, list(sums), list(positions.values())
    )

    bucket_cumsum = F.sum("_copies").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    candidates = lookup_join(
        value_counts.select(
            *keys, "_band", value_col, F.col("row_count").alias("_copies")
        ),
        buckets,
        [*keys, "_band"],
    ).withColumn("_through", F.col("_before") + bucket_cumsum)

    def interpolate_at(position: Column) -> Column:
        lower = F.min(F.when(F.col("_through") > F.floor(position), F.col(value_col)))
        upper = F.min(F.when(F.col("_through") > F.ceil(position), F.col(value_col)))
        return lower + (upper - lower) * (position - F.floor(position))

    return candidates.groupBy(*keys, *sums).agg(
        *[interpolate_at(position).alias(name) for name, position in positions.items()]
    )


def _find_quantile_buckets(
    value_counts: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    positions: Sequence[Column],
) -> DataFrame:
    """Return the buckets around each position, with their row offset ``_before`` and group totals."""
    running_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = F.sum("row_count").over(running_window)
    buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *keys,
            "_band",
            (cumulative_count - F.col("row_count")).alias("_before"),
            cumulative_count.alias("_through"),
            *[F.sum(name).over(group_window).alias(name) for name in sum_cols],
        )
    )
    overlap_conditions = [
        (F.col("_before") <= F.ceil(position)) & (F.col("_through") > F.floor(position))
        for position in positions
    ]
    return buckets.filter(reduce(or_, overlap_conditions)).drop("_through")
