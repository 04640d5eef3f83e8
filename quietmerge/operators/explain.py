"""Explain what a merge would do and why, without executing it.

``pairs`` are rows with ``old`` and ``new`` structs, as returned by ``merge.match_rows``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.functions.compare import ChangeDetector
from quietmerge.functions.names import (
    alias_columns,
    column,
    columns,
    pack_struct,
    unpack_struct,
)
from quietmerge.functions.text import to_display_string
from quietmerge.operators.keyed import DELETE, INSERT, SKIP, UPDATE, KeyedTable
from quietmerge.operators.merge import MergeRules
from quietmerge.operators.skew import lookup
from quietmerge.operators.timeline import Timeline, lag_value

# Maps each merge outcome to the name of its count column in reports.
COUNT_COLUMNS = {INSERT: "inserts", UPDATE: "updates", DELETE: "deletes", SKIP: "skips"}


def find_changed_cells(
    pairs: DataFrame, keys: Sequence[str], detector: ChangeDetector
) -> DataFrame:
    """Return the key, ``column_name``, ``old_value`` and ``new_value`` of each changed cell."""
    old, new = F.col("old"), F.col("new")
    differs = detector.cells()
    cells = [
        F.when(
            differs[field.name],
            F.struct(
                F.lit(field.name).alias("column_name"),
                to_display_string(old[field.name], field.dataType).alias("old_value"),
                to_display_string(new[field.name], field.dataType).alias("new_value"),
            ),
        )
        for field in detector.fields
    ]
    return pairs.where(detector.differs()).select(
        *unpack_struct(old, keys), F.inline(F.array_compact(F.array(*cells)))
    )


def find_missed_null_changes(
    pairs: DataFrame, keys: Sequence[str], detector: ChangeDetector
) -> DataFrame:
    """Return the rows that a plain ``<>`` comparison misses because all their changes involve null.

    Each compared column produces a ``<name>_change`` column: ``to_null``, ``from_null`` or ``same``.
    """
    old, new = F.col("old"), F.col("new")
    null_unsafe_detector = ChangeDetector(
        detector.fields, detector.collations, null_safe=False
    )
    transitions = {
        f"{name}_change": F.when(~differs, "same")
        .when(new[name].isNull(), "to_null")
        .otherwise("from_null")
        for name, differs in detector.cells().items()
    }
    missed = pairs.where(detector.differs() & ~null_unsafe_detector.differs())
    return missed.select(*unpack_struct(old, keys), *alias_columns(transitions))


def classify_cosmetic_changes(pairs: DataFrame, rules: MergeRules) -> DataFrame:
    """Return the post-update row for each pair, with its ``outcome``.

    A row that is skipped only because of the table's collations has the outcome ``cosmetic``.
    """
    op = F.col("op")
    exact_detector = ChangeDetector(rules.gate.fields)
    outcome = F.when((op == SKIP) & exact_detector.differs(), "cosmetic").otherwise(op)
    return (
        pairs.withColumn("op", rules.outcome(remove=F.lit(False)))
        .select(rules.stored(op).alias("row"), outcome.alias("outcome"))
        .select("row.*", "outcome")
    )


def find_stale_images(target: KeyedTable, before_images: DataFrame) -> DataFrame:
    """Return a statement's before-images that no longer match the stored rows.

    Another writer modified those rows after the client read them, so the statement would cause a
    lost update. ``problem`` is ``gone`` or ``changed``; for the latter, ``changed_columns`` lists
    the columns that differ.
    """
    target_cols = target.rows.columns
    stored = F.col("_qm_stored")
    detector = MergeRules(
        target, [name for name in target_cols if name in before_images.columns]
    ).gate
    struct_cols = "_qm_stored", "_qm_image"
    rows = target.rows.select(
        *columns(target.keys), pack_struct(target_cols).alias("_qm_stored")
    )
    problem = F.when(stored.isNull(), "gone").when(
        detector.differs(*struct_cols), "changed"
    )
    changed_columns = F.when(stored.isNotNull(), detector.changed_columns(*struct_cols))
    return (
        lookup(before_images, rows, target.keys, null_safe=target.spec.nullable_keys)
        .withColumn("_qm_image", pack_struct(field.name for field in detector.fields))
        .withColumns({"problem": problem, "changed_columns": changed_columns})
        .where(F.col("problem").isNotNull())
        .drop(*struct_cols)
    )


def compare_revisions(
    rows: DataFrame, keys: Sequence[str], revision_col: str, detector: ChangeDetector
) -> DataFrame:
    """Return the ``changed_columns`` between consecutive revisions, omitting each key's first."""
    row = pack_struct(field.name for field in detector.fields)
    return (
        Timeline.of(rows, keys, [revision_col])
        .look(_qm_previous=lag_value(row))
        .rows.where(F.col("_qm_previous").isNotNull())
        .withColumn("_qm_row", row)
        .withColumn(
            "changed_columns", detector.changed_columns("_qm_previous", "_qm_row")
        )
        .select(*columns([*keys, revision_col]), "changed_columns")
    )


def column_churn(pairs: DataFrame, detector: ChangeDetector) -> DataFrame:
    """Report which columns cause updates. One that is often the sole cause may be worth ignoring.

    Returns one row per ``column_name``, counting all ``pairs`` and those in which the column
    ``changed``, changed ``to_null`` or ``from_null``, or was the only change (``sole_cause``).
    """
    old, new = F.col("old"), F.col("new")
    changed_column_count = F.when(
        detector.differs(), F.size(detector.changed_columns())
    )
    report_rows = [
        {
            "column_name": F.lit(name),
            "pairs": F.count("*"),
            "changed": F.count_if(differs),
            "to_null": F.count_if(differs & new[name].isNull()),
            "from_null": F.count_if(differs & old[name].isNull()),
            "sole_cause": F.count_if(differs & (F.col("causes") == 1)),
        }
        for name, differs in detector.cells().items()
    ]
    return aggregate_report_rows(
        pairs.withColumn("causes", changed_column_count), report_rows
    )


def dry_run_merge(
    pairs: DataFrame, settings: Mapping[str, MergeRules], runs: int = 2
) -> DataFrame:
    """Count the outcomes of a full merge under several settings, repeating it ``runs`` times.

    Updates that recur in every run indicate a column that is compared but never assigned. A merge
    processes each key independently, so all settings and runs are projections of the single full
    outer join in ``pairs``.
    """
    report_rows, outcome_cols = [], []
    rows = pairs.withColumns(
        {f"stored_{index}": F.col("old") for index in range(len(settings))}
    )
    for run in range(1, runs + 1):
        outcome_exprs, stored_exprs = {}, {}
        for index, (name, rules) in enumerate(settings.items()):
            stored_col, op = f"stored_{index}", F.col(f"op_{index}_{run}")
            outcome_exprs[f"op_{index}_{run}"] = rules.outcome(
                F.isnotnull(stored_col), stored_col
            )
            stored_exprs[stored_col] = rules.stored(op, stored_col)
            counts = {
                label: F.count_if(op == outcome)
                for outcome, label in COUNT_COLUMNS.items()
            }
            report_rows.append({"setting": F.lit(name), "run": F.lit(run), **counts})
        rows = rows.withColumns(outcome_exprs).withColumns(stored_exprs)
        outcome_cols += outcome_exprs
    return aggregate_report_rows(rows.select(*outcome_cols), report_rows)


def group_impact(
    before: DataFrame, after: DataFrame, changes: DataFrame, group_col: str
) -> DataFrame:
    """Summarize the impact of a write per value of ``group_col``, such as a partition column.

    Returns ``rows_before``, ``rows_after``, the number of ``changes`` affecting the group, and the
    ``action``: ``created``, ``removed``, ``rewritten`` or ``kept``. A row that moves between groups
    counts as a change in both.
    """
    old, new = F.col("old"), F.col("new")
    is_same_group = old.isNotNull() & old[group_col].eqNullSafe(new[group_col])
    tagged_rows = (
        before.select(column(group_col), F.lit("rows_before").alias("_qm_tally"))
        .union(after.select(column(group_col), F.lit("rows_after")))
        .union(changes.where(old.isNotNull()).select(old[group_col], F.lit("changes")))
        .union(
            changes.where(new.isNotNull() & ~is_same_group).select(
                new[group_col], F.lit("changes")
            )
        )
    )
    metric_names = ["rows_before", "rows_after", "changes"]
    action = (
        F.when(F.col("rows_before") == 0, "created")
        .when(F.col("rows_after") == 0, "removed")
        .when(F.col("changes") > 0, "rewritten")
        .otherwise("kept")
    )
    return (
        tagged_rows.groupBy(column(group_col))
        .agg(
            *(
                F.count_if(F.col("_qm_tally") == name).alias(name)
                for name in metric_names
            )
        )
        .select(column(group_col), action.alias("action"), *metric_names)
    )


def aggregate_report_rows(
    rows: DataFrame, report_rows: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per entry of ``report_rows`` in a single pass, even if ``rows`` is empty."""
    report_array = F.array(
        *(F.struct(*alias_columns(report_row)) for report_row in report_rows)
    )
    return rows.agg(report_array.alias("lines")).select(F.inline("lines"))
