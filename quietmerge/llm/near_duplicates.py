"""An exact join of documents on the Jaccard similarity of their word shingles.

Jaccard distance is a metric, and the join follows Jacox and Samet, "Metric Space Similarity Joins"
(2008). With ``e`` the largest distance of a link:

1. Pivots are chosen. A point within ``e`` of any joins the Voronoi region of the nearest.
2. By the triangle inequality, a member's partners lie within ``2e`` of its pivot. Such points are
   copied into the region's window.
3. The points that are left over are partitioned again in the same way, around more pivots.
4. Each region is joined to its window, again by pivots and windows (``region_join``).

Unrelated documents are all at a distance of about 1, so a few random pivots would tell none of them
apart. Here every cluster gets a pivot of its own, and a point is measured only against the pivots
that can be within ``2e`` of it: those that share one of its rarest shingles.

A crowd of copies is one point, and a crowd of near copies one region, whose members are connected
through their pivot without ever being compared with each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.llm.components import connected_components, with_component
from quietmerge.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    with_columns_computed_once,
    document_key,
    unpack_row,
    with_packed_row,
)
from quietmerge.llm.region_join import join_regions, linked_visitors
from quietmerge.llm.shingles import BuiltInShingleSets, ShingleSets
from quietmerge.operators.skew import join_on_keys
from quietmerge.sources.scratch import materialize, materialize_steps

# From one level to the next, so many times more pivots may share a shingle.
PIVOT_GROWTH = 32


def group_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80, built_in: bool = False
) -> DataFrame:
    """Put documents whose similarity is at least ``percent`` in one component, transitively.

    A document's set holds its distinct runs of ``width`` words, with A to Z in lower case; a
    shorter text is one run. Three columns are added, in place of any of their names:
    ``n_shingles``, ``component_id``, which is the smallest ``doc_id`` that links reach, and
    ``component_size``, the number of documents there.

    A text that is null or has no words links with nothing, and neither does a row without
    ``doc_id``, whose component is null. Rows equal in id and text are one document. A similarity
    that ties with ``percent`` links, and no text is too long. An empty table gives no rows.

    With ``built_in``, no Python runs on the executors. That is slower and gives the same result.
    """

    def label() -> DataFrame:
        space = _PartitionedCorpus.of(docs, width, percent, built_in)
        is_comparable = F.isnotnull("doc_id") & (F.col("size") > 0)
        grouped = materialize(
            with_component(space.documents, space.components(), "set_id", "root")
        )
        labels = grouped.where(is_comparable).groupBy("root")
        labels = materialize(
            labels.agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        )
        return grouped.join(labels, "root", "left").select(
            *DOCUMENT_KEY_COLUMNS,
            F.col("size").alias("n_shingles"),
            F.when(is_comparable, F.col("first"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
            F.when(is_comparable, F.col("n")).otherwise(1).alias("component_size"),
        )

    labelled = materialize_steps(docs.sparkSession, label)
    rows = join_on_keys(
        with_packed_row(docs, **document_key()),
        labelled,
        DOCUMENT_KEY_COLUMNS,
        "left",
        True,
    )
    return unpack_row(
        rows,
        **{name: F.col(name) for name in labelled.drop(*DOCUMENT_KEY_COLUMNS).columns},
    )


def similar_pairs(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Every link of ``group_near_duplicates``, as ``doc_id``, ``other_id`` and ``similarity``.

    The smallest id among documents with equal sets stands for them. It has one row for each of its
    copies and one for each linked set with a greater id, so a crowd of distinct near copies gives
    rows in the square of its size.
    """

    def pairs() -> DataFrame:
        space = _PartitionedCorpus.of(docs, width, percent)
        documents = space.documents.where(F.isnotnull("doc_id") & (F.col("size") > 0))
        firsts = materialize(
            documents.groupBy("set_id").agg(F.min("doc_id").alias("first"))
        )
        copies = documents.join(firsts, "set_id").where("doc_id > first")
        links = space.links()
        for end in ("point", "partner"):
            links = links.join(firsts.toDF(end, f"{end}_id"), end)
        return links.select(
            F.least("point_id", "partner_id").alias("doc_id"),
            F.greatest("point_id", "partner_id").alias("other_id"),
            "similarity",
        ).union(copies.select("first", "doc_id", F.lit(1.0)))

    return materialize_steps(docs.sparkSession, lambda: pairs().distinct())


@dataclass(frozen=True)
class _PartitionedCorpus:
    """A corpus partitioned into regions.

    Attributes:
        documents: The ``set_id`` and ``size`` of each document.
        points: The sets that may have a partner.
        placements: Each ``point`` with every ``pivot`` within ``2e`` of it, their ``similarity``,
            and whether they are ``linked``.
        built_in: Whether components are found by built-in functions only.
    """

    documents: DataFrame
    points: DataFrame
    placements: DataFrame
    percent: int
    built_in: bool

    @staticmethod
    def of(
        docs: DataFrame, width: int, percent: int, built_in: bool = False
    ) -> _PartitionedCorpus:
        """Shingle ``docs`` and place their sets."""
        if not 50 < percent <= 100:
            raise ValueError("the similarity must be above 50 percent and at most 100")
        sets = (BuiltInShingleSets if built_in else ShingleSets)(docs, width, percent)
        census = sets.census()
        points = materialize_steps(docs.sparkSession, lambda: sets.points(census))

        levels, unplaced = [], points
        while not levels or not unplaced.where(_is_pivot_candidate(percent)).isEmpty():
            pivots = _choose_pivots(
                unplaced, percent, lanes=PIVOT_GROWTH ** len(levels)
            )
            levels.append(
                materialize(_compute_pivot_similarities(unplaced, pivots, percent))
            )
            unplaced = materialize(
                unplaced.join(levels[-1].where("linked"), "point", "left_anti")
            )
        documents = census.drop("witnesses").distinct()
        return _PartitionedCorpus(
            documents, points, reduce(DataFrame.union, levels), percent, built_in
        )

    def links(self) -> DataFrame:
        """All links between different sets, some of them twice."""
        others = self.placements.where("point != pivot")
        inner = join_regions(
            self._members(), others, self.points, self.percent, every_link=True
        )
        return inner.union(
            others.where("linked").select("point", "pivot", "similarity")
        )

    def components(self) -> DataFrame:
        """The components of ``links``. A point visits only regions that it is not yet joined to."""
        known = connected_components(
            self.placements.where("linked").select("point", "pivot")
        )
        visitors = self.placements.where("NOT linked")
        for end in ("point", "pivot"):
            visitors = with_component(visitors, known, end, f"{end}_root")
        visitors = visitors.where("point_root != pivot_root")
        join = (
            linked_visitors
            if self.built_in
            else partial(join_regions, every_link=False)
        )
        further = materialize(
            join(self._members(), visitors, self.points, self.percent)
        )
        if further.isEmpty():
            return known
        return connected_components(known.union(further.select("point", "partner")))

    def _members(self) -> DataFrame:
        nearest = F.max(F.struct("similarity", "pivot")).alias("home")
        homes = self.placements.where("linked").groupBy("point").agg(nearest)
        return homes.select("point", "home.*").where("point != pivot")


def _is_pivot_candidate(percent: int) -> Column:
    """Whether a set shares enough to link with one of its own size. One end of each link does."""
    return (100 + percent) * F.size("shared").cast("long") >= 2 * percent * F.col(
        "size"
    )


def _prefix_length(percent: int) -> Column:
    """Two sets within ``2e`` have a common shingle among so many of each one's rarest."""
    least_overlap = F.expr(f"(size * {2 * percent - 100} + 99) DIV 100")
    return (F.size("shared") - least_overlap + 1).cast("int")


def _build_prefix_postings(points: DataFrame, percent: int) -> DataFrame:
    """Each ``shingle`` of the prefixes. ``rest`` counts it and the shared ones that follow it."""
    prefix = F.posexplode(F.slice("shared", 1, _prefix_length(percent))).alias(
        "index", "shingle"
    )
    postings = points.withColumn("n_shared", F.size("shared").cast("long")).select(
        "*", prefix
    )
    return postings.drop("shared").withColumn(
        "rest", F.col("n_shared") - F.col("index")
    )


def _choose_pivots(points: DataFrame, percent: int, lanes: int) -> DataFrame:
    """Points that are spread out: at most ``lanes`` of them have the same shingle in their prefix.

    Points are dealt into lanes, and a pivot beats all rivals in its lane on each of its shingles.
    The set with the smallest private share wins, since it tends to be the original of its cluster.
    """
    private_share = F.expr("(size - n_shared) * 1024 DIV size")
    priority = F.shiftleft(private_share, 52) + F.shiftrightunsigned("point", 12)
    wins = (
        _build_prefix_postings(points.where(_is_pivot_candidate(percent)), percent)
        .groupBy("shingle", F.pmod(F.xxhash64("point", F.lit(lanes)), F.lit(lanes)))
        .agg(F.min_by("point", priority).alias("point"))
        .groupBy("point")
        .count()
    )
    pivots = points.join(wins, "point").where(F.col("count") == _prefix_length(percent))
    return materialize(pivots.drop("count"))


def _compute_pivot_similarities(
    points: DataFrame, pivots: DataFrame, percent: int
) -> DataFrame:
    """The exact similarity of every point to every pivot within ``2e`` of it."""
    window = 2 * percent - 100
    renamed = {
        "point": "pivot",
        **{name: f"pivot_{name}" for name in ("size", "shared", "rest")},
    }
    sizes = F.col("size") + F.col("pivot_size")
    candidates = (
        _build_prefix_postings(points, percent)
        .join(
            _build_prefix_postings(pivots, percent).withColumnsRenamed(renamed),
            "shingle",
        )
        .where((100 + window) * F.least("rest", "pivot_rest") >= window * sizes)
        .select("point", "pivot")
        .distinct()
    )
    shared = F.size(F.array_intersect("shared", "pivot_shared"))
    overlap = F.when(F.col("point") == F.col("pivot"), F.col("size")).otherwise(shared)
    common = F.col("common")
    union = F.col("sizes") - F.col("common")
    pairs = candidates.join(points, "point").join(
        pivots.withColumnsRenamed(renamed), "pivot"
    )
    return (
        with_columns_computed_once(pairs, common=overlap, sizes=sizes)
        .where(100 * common >= window * union)
        .select(
            "point",
            "pivot",
            (common / union).alias("similarity"),
            (100 * common >= percent * union).alias("linked"),
        )
    )
