"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.operators.report_audit import report_lag
from signalbox.schemas import ARRIVAL_ORDER

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error under 1 percent.
_REGISTER_BITS = 14


def _arrival_date() -> Column:
    return F.col("proctime").cast("date").alias("arrival_date")


def build_daily_sketches(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of train and trip ids per feed and arrival date."""
    # The sketch ignores empty strings, which are valid ids here, so prefix every id.
    sketches = [
        F.hll_sketch_agg(F.concat(F.lit("#"), column), _REGISTER_BITS).alias(name)
        for name, column in (("trains", "train_id"), ("trips", "trip_id"))
    ]
    return (
        reports.join(routes, "route_id")
        .groupBy("feed_id", _arrival_date())
        .agg(*sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per feed and date, with subtotals and a grand total, from the sketches alone."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("trains", "trips")
    ]
    with_period = sketches.withColumn("period", F.col("arrival_date").cast("string"))
    return (
        with_period.cube("feed_id", "period")
        .agg(*estimates)
        .fillna("(all)", ["feed_id", "period"])
    )


def estimate_lag_quantiles(
    reports: DataFrame, routes: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 report lag per feed and arrival date."""
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    lags = reports.filter(F.col("timestamp") > 0).select(
        *ARRIVAL_ORDER, "route_id", _arrival_date(), report_lag().alias("lag")
    )
    summary = (
        lags.distinct()
        .join(routes, "route_id")
        .groupBy("feed_id", "arrival_date")
        .agg(
            F.count("*").alias("reports"),
            F.percentile_approx(
                "lag", list(quantiles.values()), round(1 / rank_error)
            ).alias("estimates"),
        )
    )
    estimates = {
        name: F.col("estimates")[index].cast("double")
        for index, name in enumerate(quantiles)
    }
    return summary.withColumns(estimates).drop("estimates")


def find_heavy_hitters(
    reports: DataFrame, min_share: float = 0.015, max_items_tracked: int = 4096
) -> DataFrame:
    """Find train ids estimated to account for at least ``min_share`` of a day's rows.

    A frequent-items sketch tracks ``max_items_tracked`` ids per date, with an error below
    3.5 / ``max_items_tracked`` of that date's row count.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("train_id"),
        F.lit(int(2 / min_share)),
        F.lit(max_items_tracked),
    )
    daily_top_k = (
        reports.dropna(subset="train_id")
        .groupBy(_arrival_date())
        .agg(F.count("*").alias("day_rows"), top_k.alias("top"))
    )
    candidates = daily_top_k.select(
        "arrival_date", "day_rows", F.inline("top").alias("train_id", "est_rows")
    )
    return candidates.filter(F.col("est_rows") >= min_share * F.col("day_rows")).select(
        "arrival_date", "train_id", "day_rows", "est_rows"
    )
