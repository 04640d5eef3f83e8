"""Queries on product specification revisions with array, struct, float and binary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.functions.compare import IGNORE_ORDER, ChangeDetector
from quietmerge.operators.explain import compare_revisions
from quietmerge.operators.keyed import KeyedTable
from quietmerge.operators.merge import merge
from quietmerge.queries.tables import read
from quietmerge.spec import TableSpec

REVISIONS = TableSpec(
    keys=["product_id", "revision"], collations={"attrs": IGNORE_ORDER}
)
TAG_LINKS = TableSpec(keys=["product_id", "tag"])


def spec_change_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each revision differs from the previous one, and in which columns."""
    revisions = read(spark, sf_dir, "spec_revisions")
    detector = ChangeDetector.over(
        revisions.schema, REVISIONS.compared(revisions.columns), REVISIONS.collations
    )
    return compare_revisions(revisions, ["product_id"], "revision", detector).select(
        "product_id",
        "revision",
        (F.size("changed_columns") > 0).alias("changed"),
        F.array_join("changed_columns", ",").alias("changed_columns"),
    )


def tag_links_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the product-tag bridge table from each product's first revision to its latest.

    The table has only key columns, so a link is inserted, deleted or skipped but never updated.
    """
    by_product = read(spark, sf_dir, "spec_revisions").groupBy("product_id")

    def build_tag_links(tags: Column) -> DataFrame:
        product_tags = by_product.agg(
            F.array_distinct(F.array_compact(tags)).alias("tags")
        )
        return product_tags.select("product_id", F.explode("tags").alias("tag"))

    target = KeyedTable(
        build_tag_links(F.min_by("tags", "revision")), TAG_LINKS, "tag_links"
    )
    source = build_tag_links(F.max_by("tags", "revision"))
    return merge(target, source, delete_missing=True, validate=False).outcomes()
