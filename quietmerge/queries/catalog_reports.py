"""Read-only reports explaining how merging the staged delivery would change the catalog."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quietmerge.functions.compare import IGNORE_CASE, ChangeDetector
from quietmerge.operators.estimates import estimate_change_rates
from quietmerge.operators.explain import (
    find_changed_cells,
    dry_run_merge,
    find_missed_null_changes,
)
from quietmerge.operators.merge import MergeRules, match_rows
from quietmerge.queries.tables import (
    CATALOG_COLUMNS,
    CATALOG_TEXT_COLUMNS,
    keyed,
    read,
    read_staged_catalog,
)


def catalog_changed_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per product and changed column, with the old and new values."""
    catalog = keyed(spark, sf_dir, "catalog_stored")
    pairs_df = match_rows(catalog, read_staged_catalog(spark, sf_dir))
    return find_changed_cells(
        pairs_df, ["id"], ChangeDetector.over(catalog.schema, CATALOG_COLUMNS)
    )


def catalog_missed_null_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return products with text changes that a non-null-safe ``<>`` comparison would miss."""
    target = keyed(spark, sf_dir, "catalog_stored").narrowed(CATALOG_TEXT_COLUMNS)
    pairs_df = match_rows(
        target, read_staged_catalog(spark, sf_dir, CATALOG_TEXT_COLUMNS)
    )
    return find_missed_null_changes(
        pairs_df, ["id"], ChangeDetector.over(target.schema, CATALOG_TEXT_COLUMNS)
    )


def catalog_merge_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the merge twice under four comparison settings to show which writes each avoids."""
    catalog = keyed(spark, sf_dir, "catalog_stored")

    def build_rules(null_safe: bool = True, **spec_overrides) -> MergeRules:
        target = replace(catalog, spec=replace(catalog.spec, **spec_overrides))
        return MergeRules(target, CATALOG_COLUMNS, null_safe)

    settings = {
        "default": build_rules(),
        "ignore_modified": build_rules(ignore=["modified"]),
        "ignore_case": build_rules(
            collations=dict.fromkeys(CATALOG_TEXT_COLUMNS, IGNORE_CASE)
        ),
        "plain_inequality": build_rules(null_safe=False),
    }
    return dry_run_merge(
        match_rows(catalog, read_staged_catalog(spark, sf_dir), how="full"), settings
    )


def catalog_change_rate_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate outcome rates from a sample to choose between conditional merge and overwrite."""
    catalog = keyed(spark, sf_dir, "catalog_stored")
    return estimate_change_rates(
        catalog, read(spark, sf_dir, "catalog_staged"), "line_no"
    )
