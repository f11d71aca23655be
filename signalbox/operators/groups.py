"""Skew-safe ranks, quantiles, joins and size checks that avoid loading an entire group into one task."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.workspace import checkpoint_df, materialize_to_parquet

ROWS_PER_SALT = 500
_MAX_TASK_FACTOR = 16

ROWS_PER_TASK = 500_000
_PROBES_PER_TASK = 500


def task_count(spark: SparkSession, rows: float, rows_per_task: int) -> int:
    """Return the task count for about ``rows_per_task`` rows each, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(rows / rows_per_task / cores), 1)


def reduce_in_partitions(
    rows: DataFrame, keys: Sequence[str], reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce`` to ``rows`` in partitions of bounded size; ``reduce`` must process each key independently.

    For small groups, map-side aggregation saves nothing and holds a whole input split in memory. Rows are
    therefore repartitioned first, and all aggregates in ``reduce`` reuse that shuffle. Only hot keys too large for
    one task skip the repartition. Eagerly scans ``rows`` to estimate sizes; the estimates do not affect the result.
    """
    key = F.xxhash64(*keys)
    rate = min(_PROBES_PER_TASK / ROWS_PER_TASK, 1.0)
    sizes = (
        rows.select(key.alias("key"))
        .sample(rate, seed=0)
        .groupBy("key")
        .agg((F.count("*") / rate).alias("size"))
    )
    total, hot_keys = sizes.agg(
        F.sum("size"), F.collect_list(F.when(sizes["size"] > ROWS_PER_TASK, sizes.key))
    ).first()
    num_partitions = task_count(rows.sparkSession, total or 0, ROWS_PER_TASK)
    if not hot_keys:
        return reduce(rows.repartition(num_partitions, *keys))
    is_hot_key = key.isin(hot_keys)
    return reduce(rows.filter(~is_hot_key).repartition(num_partitions, *keys)).union(
        reduce(rows.filter(is_hot_key))
    )


def rank_counts(
    rows: DataFrame, keys: Sequence[str], count_col: str, name: str
) -> DataFrame:
    """Rank each distinct ``count_col`` value in a group as 1 plus the number of rows with a greater value.

    Join the result back to rank the rows. Counts that sum to n take at most sqrt(2n) distinct values,
    so the window stays small even without grouping keys.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = rows.groupBy(*keys, count_col).agg(F.count("*").alias("tied"))
    rank = F.coalesce(F.sum("tied").over(preceding), F.lit(0)) + 1
    return histogram.select(*keys, count_col, rank.cast("int").alias(name))


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute ``samples`` and percentiles per group from a histogram, at rank ceil(samples * percent / 100)."""
    group_window = Window.partitionBy(*keys)
    histogram = rows.groupBy(*keys, value_col).agg(F.count("*").alias("tied"))
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("tied").over(group_window.orderBy(value_col)),
            "samples": F.sum("tied").over(group_window),
        }
    )
    return cumulative_counts.groupBy(*keys, "samples").agg(
        *(
            F.min(
                F.when(
                    F.col("reached") * 100 >= F.col("samples") * percent,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percent in percents.items()
        )
    )


def split_by_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``max_rows`` rows and larger groups (``None`` if there are none).

    Eagerly counts ``rows``, so pass a materialized DataFrame.
    """
    hot_keys = (
        rows.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)
    )
    if hot_keys.isEmpty():
        return rows, None
    hot_keys = checkpoint_df(hot_keys)
    return rows.join(hot_keys, list(keys), "left_anti"), rows.join(
        hot_keys, list(keys), "left_semi"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join with salting, for skewed join keys that have many rows on both sides.

    A hot key costs the product of its row counts, which Spark's size-based skew detection misses. Its right rows are
    hashed into buckets of about ``rows_per_salt``, and its left rows are replicated to each. Eagerly counts ``right``.
    """
    salt_counts = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    hot_keys = materialize_to_parquet(salt_counts.filter(F.col("salts") > 1))
    total_salts = hot_keys.agg(F.sum("salts")).first()[0]
    if not total_salts:
        return left.join(right, list(keys))
    salts = F.coalesce("salts", F.lit(1))
    num_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(rows: DataFrame, salt: Column) -> DataFrame:
        salted = (
            rows.join(hot_keys, list(keys), "left")
            .withColumn("salt", salt)
            .drop("salts")
        )
        return salted.repartition(
            min(num_tasks + total_salts, _MAX_TASK_FACTOR * num_tasks), *keys, "salt"
        )

    left_salt = F.explode(F.sequence(F.lit(0), salts - 1))
    right_salt = F.pmod(F.xxhash64(*right.columns), salts)
    return (
        salt_and_repartition(left, left_salt)
        .join(salt_and_repartition(right, right_salt), [*keys, "salt"])
        .drop("salt")
    )
