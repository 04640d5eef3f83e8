"""Churn analysis for the stock table: causes, write cost, capacity sizing and partitioning."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.operators.churn import (
    compute_batch_activity,
    detect_flip_flops,
    count_no_ops_by_writer,
    compute_rewrite_costs,
)
from quietmerge.operators.estimates import (
    find_hot_keys,
    estimate_lifetime_quantiles,
    estimate_daily_distinct_keys,
)
from quietmerge.operators.forecast import forecast_changes, forecast_error
from quietmerge.operators.history import versions
from quietmerge.operators.layout_advice import LayoutAdvice, advise_layout
from quietmerge.queries.tables import (
    STOCK_KEY,
    STOCK_LOG_SPEC,
    SYNC_INTERVAL_HOURS,
    read,
)

log = logging.getLogger(__name__)

# Models are trained on writes before this cutoff and evaluated on the following week.
HELD_OUT_FROM = datetime(2024, 3, 22)
# The week before the holdout is the validation period for selecting among candidates.
TRIAL_FROM = datetime(2024, 3, 15)

REVERT_WINDOW = timedelta(hours=24)
PRODUCT_BUCKETS = 256
ADVISED_PARTITIONS = 256


def writer_no_op_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fraction of each application's writes that are no-ops and can be skipped."""
    writes, levels = _read_writes_and_levels(spark, sf_dir)
    return count_no_ops_by_writer(writes, STOCK_LOG_SPEC, "writer", levels)


def stock_flip_flops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find applications that revert each other's changes within a day."""
    writes, levels = _read_writes_and_levels(spark, sf_dir)
    return detect_flip_flops(writes, STOCK_LOG_SPEC, "writer", REVERT_WINDOW, levels)


def stock_write_amplification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the partition rewrites caused by four-hourly merges across three layouts.

    Each layout is measured with and without change detection.
    """
    writes, levels = _read_writes_and_levels(spark, sf_dir)
    layouts = {
        "depot": F.col("depot_id"),
        "product": F.pmod("product_id", F.lit(PRODUCT_BUCKETS)),
        "created": F.col("created").cast("date"),
    }
    activity = compute_batch_activity(
        writes, STOCK_LOG_SPEC, levels, SYNC_INTERVAL_HOURS
    )
    return compute_rewrite_costs(activity, levels, STOCK_KEY, layouts)


def touched_keys_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct keys written, to size merges and streaming state."""
    return estimate_daily_distinct_keys(
        read(spark, sf_dir, "stock_writes"), STOCK_KEY, "written_at"
    )


def hot_keys_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the hot keys that each account for at least 0.1% of all writes."""
    hot_keys = find_hot_keys(
        read(spark, sf_dir, "stock_writes"), STOCK_KEY, share=0.001
    )
    return hot_keys.withColumnRenamed("row_count", "rows_estimate")


def version_lifetime_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of row version lifetime per depot, in seconds, ignoring no-op writes."""
    history = versions(read(spark, sf_dir, "stock_writes"), STOCK_LOG_SPEC)
    return estimate_lifetime_quantiles(history, ["depot_id"])


def stock_change_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored key's change probability and actual outcome for the holdout week.

    Logs the forecast error alongside that of the best constant baseline.
    """
    forecast = _build_forecast(spark, sf_dir)
    log.info("change forecast: %s", forecast_error(forecast).first().asDict())
    return forecast


def stock_change_forecast_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean squared error of the change forecast and of the best constant baseline."""
    return forecast_error(_build_forecast(spark, sf_dir))


def churn_layout_advice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each stored key a ``partition`` in the learned ``layout`` that minimizes rewrites."""
    advice = _build_layout_advice(spark, sf_dir)
    return advice.placement.withColumn("layout", F.lit(advice.layout))


def churn_layout_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the holdout-week rewrite cost of each layout evaluated by ``churn_layout_advice``."""
    return _build_layout_advice(spark, sf_dir).scores


def _build_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    writes, levels = _read_writes_and_levels(spark, sf_dir)
    return forecast_changes(
        writes, STOCK_LOG_SPEC, levels, HELD_OUT_FROM, group_by=["depot_id"]
    )


def _build_layout_advice(spark: SparkSession, sf_dir: str) -> LayoutAdvice:
    writes, levels = _read_writes_and_levels(spark, sf_dir)
    return advise_layout(
        writes,
        STOCK_LOG_SPEC,
        levels,
        partitions=ADVISED_PARTITIONS,
        trial_from=TRIAL_FROM,
        held_out_from=HELD_OUT_FROM,
        batch_hours=SYNC_INTERVAL_HOURS,
    )


def _read_writes_and_levels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, sf_dir, "stock_writes"), read(spark, sf_dir, "stock_levels")
