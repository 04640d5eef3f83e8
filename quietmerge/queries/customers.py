"""A bulk data fix across all customers, where almost every row is already correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.functions.text import upper_case
from quietmerge.operators.keyed import SKIP, UPDATE, flatten_changes
from quietmerge.operators.rollup import Rollup
from quietmerge.operators.statements import Assignments, update_where
from quietmerge.plans.statements import update_table
from quietmerge.plans.views import refresh_rollup
from quietmerge.queries.tables import keyed, create_scratch_copy
from quietmerge.sources.scratch import create_scratch_folder

STATES = Rollup(
    ["state_abbrev"], {"customers": "count(*)", "cities": "count(DISTINCT city)"}
)


def customer_state_upper(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uppercase every state abbreviation, rewriting only partitions that contain changes."""
    customers = create_scratch_copy(keyed(spark, sf_dir, "customer_addresses"))
    outcomes_df = update_table(spark, customers.path, _upper_case_states()).outcomes()
    is_changed = (F.col("outcome") == UPDATE).alias("changed")
    return outcomes_df.select("customer_id", "state_abbrev", is_changed, "modified")


def state_rollup_after_fix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored per-state rollup after the fix, merging groups that differ only by case."""
    customers = keyed(spark, sf_dir, "customer_addresses").narrowed(
        ["state_abbrev", "city"]
    )
    path = f"{create_scratch_folder(spark, 'job')}/customers_by_state"
    refresh_rollup(path, STATES, customers.rows)
    updated_customers = update_where(customers, _upper_case_states()).table
    result = refresh_rollup(path, STATES, updated_customers.rows)

    metrics = list(STATES.figures)
    old_new_columns = [
        f"{prefix}_{metric}" for metric in metrics for prefix in ("old", "new")
    ]
    skipped_df = result.outcomes().where(F.col("outcome") == SKIP)
    return (
        flatten_changes(result.changes, STATES.keys, metrics)
        .union(skipped_df.select("state_abbrev", "outcome", *metrics, *metrics))
        .fillna(0)
        .withColumnRenamed("op", "outcome")
        .select("state_abbrev", "outcome", *old_new_columns)
    )


def _upper_case_states() -> Assignments:
    return {"state_abbrev": upper_case(F.col("state_abbrev"))}
