"""Predict which rows will change soon, so that volatile rows can be stored separately.

The model is an empirical-Bayes beta-binomial. Each key has its own constant daily change
probability. The dispersion of those probabilities is fitted across all keys by the method of
moments, and their mean is fitted per group. Each key's history then updates that prior. The model
only needs counts, so it trains in one aggregation and its results are bit-for-bit reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.functions.names import column, columns
from quietmerge.functions.times import timestamp_ntz_literal
from quietmerge.operators.skew import lookup
from quietmerge.operators.write_log import trace_states
from quietmerge.sources.scratch import materialize
from quietmerge.spec import LogSpec

# Pseudo-count of average keys added to each group to shrink its mean towards the global mean.
GROUP_SHRINKAGE = 5

# Keeps the fit finite when all keys change at the same rate, or each changes always or never.
_CORRELATION_RANGE = (0.001, 0.999)


@dataclass(frozen=True)
class _Prior:
    """The prior fitted across all keys. ``weight`` is its effective sample size in days."""

    days: int
    mean_active_days: float
    weight: float


def forecast_changes(
    writes: DataFrame,
    spec: LogSpec,
    initial: DataFrame,
    cutoff: datetime,
    group_by: Sequence[str],
    horizon_days: int = 7,
) -> DataFrame:
    """Predict the ``probability`` that each key of ``initial`` changes within the horizon.

    Only writes before ``cutoff`` are used for training. Later writes provide the ``changed`` label
    so that the forecast can be scored.

    Args:
        writes: The write log.
        spec: The column specification of the log.
        initial: The table before the first write.
        cutoff: The exclusive end of the training period and the start of the forecast.
        group_by: The key columns that group keys expected to have similar change rates.
        horizon_days: The forecast horizon in days.
    """
    horizon_end = cutoff + timedelta(days=horizon_days)
    relevant_writes = writes.where(
        column(spec.time) < timestamp_ntz_literal(horizon_end)
    )
    key_stats = materialize(_count_change_days(relevant_writes, spec, initial, cutoff))
    prior = _fit_prior(key_stats)
    group_mean = (F.sum("active_days") + GROUP_SHRINKAGE * prior.mean_active_days) / (
        F.count("*") + GROUP_SHRINKAGE
    )
    group_rates = key_stats.groupBy(*columns(group_by)).agg(
        (group_mean / prior.days).alias("daily_chance")
    )
    probability = 1 - _no_change_probability(prior, horizon_days)
    return lookup(key_stats, group_rates, group_by, "inner").select(
        *columns(spec.keys), probability.alias("probability"), "changed"
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Return the key count and the mean squared errors of the forecast and the best constant."""
    label = F.col("changed").cast("double")
    return forecast.agg(
        F.count("*").alias("keys"),
        F.avg((F.col("probability") - label) ** 2).alias("error"),
        (F.avg(label) * (1 - F.avg(label))).alias("constant_error"),
    )


def _count_change_days(
    writes: DataFrame, spec: LogSpec, initial: DataFrame, cutoff: datetime
) -> DataFrame:
    """Count each stored key's change days before ``cutoff``, with ``first_day`` and ``changed``."""
    is_before_cutoff = column(spec.time) < timestamp_ntz_literal(cutoff)
    training_day = F.when(is_before_cutoff, column(spec.time).cast("date")).alias("day")
    changes = trace_states(writes, spec, initial).rows.where("is_change")
    per_key = (
        changes.select(*columns(spec.keys), training_day)
        .distinct()
        .groupBy(*columns(spec.keys))
        .agg(
            F.count("day").alias("active_days"),
            F.min("day").alias("first_day"),
            F.bool_or(F.col("day").isNull()).alias("changed"),
        )
    )
    last_day = timestamp_ntz_literal(cutoff - timedelta(microseconds=1)).cast("date")
    return (
        initial.select(*columns(spec.keys))
        .join(per_key, list(spec.keys), "left")
        .withColumn("days_observed", F.datediff(last_day, "first_day") + 1)
        .fillna({"active_days": 0, "days_observed": 1, "changed": False})
    )


def _fit_prior(key_stats: DataFrame) -> _Prior:
    active_days = F.col("active_days")
    moments = (
        F.count("*"),
        F.sum(active_days),
        F.sum(active_days * active_days),
        F.max("days_observed"),
    )
    count, total, sum_of_squares, days = key_stats.agg(*moments).first()
    if not count:
        return _Prior(days=1, mean_active_days=0.0, weight=1.0)
    mean = total / count
    variance = sum_of_squares / count - mean**2
    # Expected variance if all keys had the same rate; overdispersion measures how much they differ.
    binomial_variance = mean * (1 - mean / days)
    overdispersion = variance / binomial_variance - 1 if binomial_variance else 0.0
    lower_bound, upper_bound = _CORRELATION_RANGE
    correlation = min(max(overdispersion / max(days - 1, 1), lower_bound), upper_bound)
    return _Prior(days, mean, weight=1 / correlation - 1)


def _no_change_probability(prior: _Prior, horizon_days: int) -> Column:
    """Return the posterior probability of ``horizon_days`` consecutive days without a change."""
    posterior_beta = (1 - F.col("daily_chance")) * prior.weight + (
        prior.days - F.col("active_days")
    )
    posterior_weight = prior.weight + prior.days
    return math.prod(
        (posterior_beta + day) / (posterior_weight + day) for day in range(horizon_days)
    )
