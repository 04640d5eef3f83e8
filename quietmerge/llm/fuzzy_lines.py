"""Fuzzy line deduplication using only built-in Spark functions.

Two lines match if the edit distance between their normalised words is small. Matches are the edges
of a graph, and one line is kept per group (connected component). Lines are bucketed by their rarest
word n-grams, so that any two matching lines share a bucket.

Exact duplicates are removed first, so a line that appears on every page costs one row. Large
buckets also avoid an all-pairs comparison. Each line is first compared with a single leader, which
connects most of a large cluster, and then with increasingly large random samples of leaders, which
connect the remainder. Only the outliers, lines still outside their bucket's largest group, are
compared with the whole bucket. Skipped pairs are either already connected or compared in another
bucket, so the groups are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quietmerge.llm.components import connected_components, with_component
from quietmerge.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    with_columns_computed_once,
    document_key,
    select_documents_with_id,
    unpack_row,
    with_packed_row,
)
from quietmerge.llm.packed_words import WORD_BYTES, pack_words
from quietmerge.llm.shared_runs import ARRAY_TABLE_SETTINGS, BYTES_PER_TASK
from quietmerge.llm.sieve import prefilter_by_keys
from quietmerge.llm.simhash import bucket_masks, buckets, with_simhash
from quietmerge.llm.word_edits import (
    allowed_edits,
    select_prefix_ngrams,
    may_be_similar,
    sketches,
)
from quietmerge.session import fixed_settings
from quietmerge.sources.scratch import materialize, materialize_steps

LETTER = r"[\p{L}\p{M}\p{N}]"

# Buckets are split across tasks in slices of about this many lines.
SLICE_LINES = 1024

# Sample additional leaders for buckets with more than this many lines outside their largest group.
FEW_STRAYS = 16

# Growth factor of the leader sample per round. A large cluster is connected by the first round that
# samples it, so each of its lines produces at most roughly this many edges.
DRAW_GROWTH = 64

# In buckets with more than MANY_STRAYS outliers, lines of up to CARRIED_WORDS words include their
# words inline. They are compared during the bucket join, so near misses are never shuffled.
MANY_STRAYS = 128
CARRIED_WORDS = 1024

# In a bucket of up to this many lines, comparing all pairs costs less than finding a leader.
FEW_LINES = 4

# Edit distance is first computed in chunks of this many words.
PIECE_WORDS = 16

# Words separated only by spaces. Java matches a plain character class, and then a single Unicode
# category, much faster than ``LETTER``.
_PHRASE = rf"(?:[ {ascii_lowercase}]+|\p{{L}}+|{LETTER})++"

# Use sort aggregation on already sorted rows to avoid building a hash table.
_SETTINGS = ARRAY_TABLE_SETTINGS | {
    "spark.sql.execution.replaceHashWithSortAgg": "true"
}

# The search runs many steps over narrow tables. Prefer full-sized tasks over more parallelism, and
# use shuffled hash joins to avoid sorting partitions that are known to be small.
_SEARCH_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(BYTES_PER_TASK),
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(BYTES_PER_TASK),
    # The search only does arithmetic on its own counts and hashes, and overflow checks are slow.
    "spark.sql.ansi.enabled": "false",
}

_PLACE = [*DOCUMENT_KEY_COLUMNS, "line_no"]


def drop_fuzzy_lines(
    docs: DataFrame, *, max_distance: int | None = None, min_similarity: float = 0.8
) -> DataFrame:
    """Remove near-duplicate lines, keeping each group's earliest line in the lowest ``doc_id``.

    Text is split on line feeds, and lines are compared by their words (lowercased sequences of
    letters and digits). Lines without words are always kept. ``text`` is rebuilt from the retained
    lines, and ``n_lines`` and ``n_removed_lines`` are added, replacing columns of the same names.

    A null text stays null and has no lines, and a row without ``doc_id`` is left unchanged. Rows
    with the same id and text count as one document, and there is no limit on line length. Empty
    input returns no rows. Distinct lines are identified by a 64-bit hash.

    Args:
        docs: The corpus.
        max_distance: If given, the maximum Hamming distance between the 64-bit SimHashes of two
            matching lines. A small distance is cheaper to search, but misses most similar lines.
        min_similarity: The minimum value of 1 - word edit distance / word count of the longer line.
    """
    with fixed_settings(docs.sparkSession, _SETTINGS):
        retained = materialize_steps(
            docs.sparkSession,
            lambda: _find_retained_lines(
                _explode_lines(docs), max_distance, min_similarity
            ),
        ).hint("shuffle_hash")
    lines = F.col("lines")
    exempt_indices = F.transform(
        lines, lambda line, index: F.when(F.isnull("doc_id") | ~_has_word(line), index)
    )
    retained_indices = F.array_union(
        F.array_compact(exempt_indices), F.coalesce("survivors", F.array())
    )
    retained_lines = F.transform(
        F.sort_array(retained_indices), lambda index: lines[index]
    )
    rows = with_packed_row(docs, **document_key(), text=F.col("text")).join(
        retained, DOCUMENT_KEY_COLUMNS, "left"
    )
    # Skip splitting the text when no lines are removed.
    is_unchanged = F.coalesce("is_whole", F.lit(False))
    rows = with_columns_computed_once(
        rows,
        lines=F.when(~is_unchanged, F.split("text", "\n")),
        text=F.when(is_unchanged, F.col("text")),
    )
    n_lines = F.coalesce(F.array_size(lines), F.array_size("survivors"))
    rows = with_columns_computed_once(rows, kept=retained_lines, n_lines=n_lines)
    return unpack_row(
        rows,
        text=F.coalesce("text", F.array_join("kept", "\n")),
        n_lines=F.zeroifnull("n_lines").cast("long"),
        n_removed_lines=F.zeroifnull(F.col("n_lines") - F.array_size("kept")).cast(
            "long"
        ),
    )


def tokenize_line(line: Column) -> Column:
    """Split a line into normalised words."""
    phrases = F.regexp_extract_all(F.lower(line), F.lit(_PHRASE), 0)
    return F.array_remove(F.split(F.array_join(phrases, " "), " "), "")


def _has_word(line: Column) -> Column:
    # A regex search decodes the whole string, so try the first character, which usually suffices.
    return F.substring(line, 1, 1).rlike(LETTER) | line.rlike(LETTER)


def _explode_lines(docs: DataFrame) -> DataFrame:
    # An inner explode would split the text a second time to check that the array is not empty.
    exploded = F.posexplode_outer("lines").alias("line_no", "line")
    # Compute the hash once; generated code would otherwise rehash the whole text for every line.
    keyed_docs = with_columns_computed_once(
        select_documents_with_id(docs), edition=F.col("edition")
    )
    keyed_docs = keyed_docs.withColumn("lines", F.split("text", "\n")).withColumn(
        "n_lines", F.size("lines")
    )
    lines = keyed_docs.select(*DOCUMENT_KEY_COLUMNS, "n_lines", exploded)
    return lines.withColumn("digest", F.xxhash64("line"))


def _find_retained_lines(
    lines: DataFrame, max_distance: int | None, min_similarity: float
) -> DataFrame:
    """Return each document's retained line numbers, the first of each group, as ``survivors``.

    ``is_whole`` is true if all of the document's lines are retained.
    """
    # Spark drops later duplicates within each task before it shuffles for this window.
    occurrence = F.row_number().over(Window.partitionBy("digest").orderBy(*_PLACE))
    distinct_lines = lines.withColumn("occurrence", occurrence).where("occurrence = 1")
    distinct_lines = distinct_lines.where(_has_word(F.col("line")))
    distinct_lines = distinct_lines.withColumn(
        "line_id", F.monotonically_increasing_id()
    )
    if max_distance is not None:
        # The SimHash step reads the lines again, so materialize them to keep the ids stable.
        distinct_lines = materialize(distinct_lines)
    spark = lines.sparkSession
    words = tokenize_line(F.col("line"))
    code_points = F.transform(words, _word_to_code_point).alias("words")
    encoded = distinct_lines.select("line_id", *_PLACE, "n_lines", code_points)
    n_words = (F.length("words") / WORD_BYTES).cast("int")
    # Skip compression: hashes compress poorly, and this table is read several times.
    with fixed_settings(spark, {"spark.sql.parquet.compression.codec": "uncompressed"}):
        encoded = materialize(pack_words(encoded).withColumn("n_words", n_words))

    def assign_buckets() -> DataFrame:
        if max_distance is None:
            return _bucket_by_ngram(encoded, min_similarity)
        return _bucket_by_simhash(
            materialize(with_simhash(distinct_lines, words, ["line_id"])), max_distance
        )

    def find_near_duplicates() -> DataFrame:
        bucketed = materialize_steps(spark, assign_buckets)
        candidates = materialize(
            prefilter_by_keys(encoded, bucketed, "line_id").join(
                bucketed, "line_id", "semi"
            )
        )
        line_sketches = materialize(sketches(candidates))
        line_words = candidates.select("line_id", "words")
        groups = _BucketMatcher(
            bucketed, line_sketches, line_words, max_distance, min_similarity
        ).groups()
        grouped = with_component(candidates, groups, "line_id", "group")
        earliest = grouped.groupBy("group").agg(
            F.min(F.struct(*_PLACE, "line_id")).alias("first")
        )
        return candidates.join(
            earliest.select("first.line_id"), "line_id", "anti"
        ).select(*_PLACE)

    with fixed_settings(spark, _SEARCH_SETTINGS):
        duplicates = materialize_steps(spark, find_near_duplicates).withColumnRenamed(
            "line_no", "later"
        )
    retained_indices = F.array_except(
        F.collect_list("line_no"), F.collect_list("later")
    )
    is_unchanged = F.count("line_no") - F.count("later") == F.max("n_lines")
    return (
        encoded.select(*_PLACE, "n_lines")
        .unionByName(duplicates, allowMissingColumns=True)
        # A document's lines are spread across partitions, so map-side aggregation saves nothing.
        .repartition(*DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(retained_indices.alias("survivors"), is_unchanged.alias("is_whole"))
    )


def _bucket_by_ngram(encoded: DataFrame, min_similarity: float) -> DataFrame:
    """Assign lines to one ``bucket`` per shared prefix n-gram, and add the bucket's ``size``."""
    bucketed = select_prefix_ngrams(encoded, min_similarity).withColumnRenamed(
        "run", "bucket"
    )
    # Similar lines share many n-grams, so keep only the rarest of the buckets with the same lines.
    candidate_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("line_id")).alias("lines")
        )
        .where("size > 1")
        .groupBy("lines", "size")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )
    return prefilter_by_keys(bucketed, candidate_buckets, "bucket").join(
        candidate_buckets, "bucket"
    )


def _bucket_by_simhash(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Return the lines of each SimHash bucket that may contain a match, with its ``size``."""
    masks = bucket_masks(max_distance, signatures.count())
    bucket = F.explode(buckets(F.col("simhash"), masks)).alias("bucket")
    default_rank_columns = F.col("line_id").alias("rarer"), F.lit(0.0).alias(
        "commonness"
    )
    bucketed = signatures.select("line_id", "simhash", bucket, *default_rank_columns)
    size = F.col("size")
    candidate_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.bit_count(F.bit_xor("simhash")).alias("distance"),
        )
        .where((size > 2) | (size == 2) & (F.col("distance") <= max_distance))
        .select("bucket", "size")
    )
    return prefilter_by_keys(bucketed, candidate_buckets, "bucket").join(
        candidate_buckets, "bucket"
    )


def _word_to_code_point(word: Column) -> Column:
    """Hash a word to one of 2^20 code points, giving one UTF-32 character per word."""
    return F.xxhash64(word).bitwiseAND((1 << 20) - 1) + 0x10000


def _decode_word_codes(words: Column) -> Column:
    return F.decode(words, "UTF-32")


def _within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``max_edits``."""
    return F.call_function("levenshtein", left, right, max_edits) >= 0


def _are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether the packed words of two lines are within the allowed edit distance.

    The sum of per-chunk distances is an upper bound on the full distance. For nearly aligned lines
    it is usually enough to confirm a match, avoiding a comparison that is quadratic in line length.
    """

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        left_chunk, right_chunk = (
            F.substring(words, start, chunk_bytes) for words in (left, right)
        )
        distance = F.levenshtein(
            _decode_word_codes(left_chunk), _decode_word_codes(right_chunk)
        )
        return F.when(left_chunk == right_chunk, acc).otherwise(acc + distance)

    chunk_bytes = PIECE_WORDS * WORD_BYTES
    max_bytes = F.greatest(F.length(left), F.length(right))
    max_edits = allowed_edits((max_bytes / WORD_BYTES).cast("int"), min_similarity)
    upper_bound = F.aggregate(
        F.sequence(F.lit(1), max_bytes, F.lit(chunk_bytes)),
        F.lit(0),
        add_chunk_distance,
    )
    is_aligned_match = (F.abs(F.length(left) - F.length(right)) <= WORD_BYTES) & (
        upper_bound <= max_edits
    )
    return is_aligned_match | _within_edit_distance(
        _decode_word_codes(left), _decode_word_codes(right), max_edits
    )


@dataclass(frozen=True)
class _BucketMatcher:
    """Finds matching lines among the ``members`` of each bucket.

    A member is compared with a ``probe`` only if the pair satisfies the ``is_due`` predicate.
    """

    members: DataFrame
    sketches: DataFrame
    spellings: DataFrame
    max_distance: int | None
    min_similarity: float
    is_due: Column | bool = True

    def groups(self) -> DataFrame:
        """Return the connected components of the match graph."""
        singletons = self.members.withColumn("group", F.col("line_id"))
        is_small = F.col("size") <= FEW_LINES
        small_buckets = singletons.where(is_small)
        large_buckets = singletons.where(~is_small)
        largest_per_line = _select_max_per_key(
            large_buckets, F.struct("size", "bucket"), "line_id"
        )
        edges = self._links(
            small_buckets.union(_select_most_common(large_buckets, "bucket")),
            small_buckets.union(largest_per_line),
        )
        groups = connected_components(edges)

        unresolved = _find_unresolved_members(large_buckets, groups)
        if unresolved.isEmpty():
            return groups
        merges = self._merges(unresolved)
        merged = _remap_groups(groups.withColumnRenamed("component", "group"), merges)
        return materialize(merges.union(merged.select("node", "group")))

    def _merges(self, unresolved: DataFrame) -> DataFrame:
        """Return the connected components of matches between groups of ``unresolved`` members."""
        n_outliers = F.col("n_strays")
        max_outliers = unresolved.agg(F.max(n_outliers)).first()[0]
        if max_outliers > MANY_STRAYS:
            unresolved = self._with_spelling(unresolved, n_outliers > MANY_STRAYS)

        merges = (
            unresolved.select("line_id", "group").toDF("node", "component").limit(0)
        )
        for stride in _leader_sampling_strides(max_outliers):
            needs_leaders = n_outliers > (
                stride if stride > DRAW_GROWTH else FEW_STRAYS
            )
            eligible = unresolved.where(needs_leaders)
            sampled = eligible.where(F.xxhash64("line_id", F.lit(stride)) % stride == 0)
            leaders = _select_most_common(eligible, "bucket", "stray").unionByName(
                sampled
            )
            edges = self._links(leaders, eligible.where("stray"))
            if not edges.isEmpty():
                merges = connected_components(merges.union(edges))
                eligible = _find_unresolved_members(
                    eligible.drop("n_strays", "stray"), merges
                )
                unresolved = unresolved.where(~needs_leaders).unionByName(eligible)

        # Compare two outliers in one direction only, and skip pairs covered by a rarer bucket.
        should_compare = ~F.col("stray") | (F.col("line_id") < F.col("probe.line_id"))
        should_compare &= F.col("rarer") != F.col("probe.rarer")
        edges = replace(self, is_due=should_compare)._links(
            unresolved.where("stray"), unresolved
        )
        return merges if edges.isEmpty() else connected_components(merges.union(edges))

    def _with_spelling(self, members: DataFrame, condition: Column) -> DataFrame:
        """Add the word codes as ``spelling`` where ``condition`` holds and the line is short enough.

        Each line gets it only in its bucket with the most outliers, as a pair may share many others.
        """
        selected = members.where(condition)
        words = F.col("words")
        target_bucket = F.max_by("bucket", F.struct("n_strays", "bucket")).alias(
            "bucket"
        )
        short_lines = self.spellings.where(
            F.length(words) <= CARRIED_WORDS * WORD_BYTES
        )
        inline_words = (
            prefilter_by_keys(short_lines, selected, "line_id")
            .join(selected.groupBy("line_id").agg(target_bucket), "line_id")
            .select("line_id", "bucket", _decode_word_codes(words).alias("spelling"))
        )
        enriched = selected.join(inline_words, ["line_id", "bucket"], "left")
        return materialize(enriched).unionByName(
            members.where(~condition), allowMissingColumns=True
        )

    def _spellings_agree(self) -> Column:
        """Check whether a member is similar to its probe; null if either ``spelling`` is null."""
        max_words = F.greatest("sketch.n_words", "probe.sketch.n_words").cast("int")
        max_edits = allowed_edits(max_words, self.min_similarity)
        return _within_edit_distance(
            F.col("spelling"), F.col("probe.spelling"), max_edits
        )

    def _links(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Return the group pair for each match between ``probes`` and ``members`` of a bucket."""
        n_slices = F.ceil(F.col("size") / SLICE_LINES)
        probes, members = (
            rows.join(self.sketches, "line_id") for rows in (probes, members)
        )
        probes = probes.select(
            "bucket",
            F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice"),
            F.struct(*probes.drop("bucket", "size").columns).alias("probe"),
        )
        is_candidate = may_be_similar(
            F.col("sketch"), F.col("probe.sketch"), self.min_similarity
        )
        if self.max_distance is not None:
            distance = F.bit_count(F.col("simhash").bitwiseXOR(F.col("probe.simhash")))
            is_candidate &= distance <= self.max_distance
        is_verified = F.lit(False)
        if "spelling" in members.columns:
            is_candidate &= F.coalesce(self._spellings_agree(), F.lit(True))
            is_verified = F.isnotnull("spelling") & F.isnotnull("probe.spelling")
        id_columns = ("line_id", "probe.line_id")
        group_columns = ("group", "probe.group")
        # A small input can produce many pairs, so the partition count must not depend on its size.
        n_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        candidates = (
            members.withColumn("slice", F.pmod("line_id", n_slices))
            .repartition(n_partitions, "bucket", "slice")
            .join(probes, ["bucket", "slice"])
            .where(
                (F.col("group") != F.col("probe.group")) & self.is_due & is_candidate
            )
            .groupBy(
                F.least(*id_columns),
                F.greatest(*id_columns),
                F.least(*group_columns),
                F.greatest(*group_columns),
            )
            .agg(F.max(is_verified))
            .toDF("one", "other", "one_group", "other_group", "is_sure")
        )
        for side in ("one", "other"):
            candidates = candidates.join(
                self.spellings.toDF(side, f"{side}_words"), side
            )
        word_columns = F.col("one_words"), F.col("other_words")
        verified = candidates.where(
            F.col("is_sure") | _are_similar(*word_columns, self.min_similarity)
        )
        return materialize(verified.select("one_group", "other_group"))


def _leader_sampling_strides(max_outliers: int) -> list[int]:
    """Return the stride for each round. A stride of n samples one in n lines as a leader."""
    strides = [DRAW_GROWTH] if max_outliers > FEW_STRAYS else []
    while strides and strides[0] * DRAW_GROWTH < max_outliers:
        strides.insert(0, strides[0] * DRAW_GROWTH)
    return strides


def _select_most_common(members: DataFrame, *keys: str) -> DataFrame:
    return _select_max_per_key(members, F.struct("commonness", "line_id"), *keys)


def _select_max_per_key(members: DataFrame, order_by: Column, *keys: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each combination of ``keys``."""
    return (
        members.groupBy(*keys)
        .agg(F.max_by(F.struct("*"), order_by).alias("best"))
        .select("best.*")
    )


def _remap_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each ``group`` by its component in ``groups``."""
    renamed = rows.withColumnRenamed("group", "former")
    return with_component(renamed, groups, "former", "group").drop("former")


def _find_unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that still have pairs to compare, each with its ``group``.

    A pair can be skipped if both lines have the same ``group`` or the same ``rarer`` bucket. Every
    remaining pair therefore includes an outlier, flagged as ``stray``: a line that differs from the
    bucket's most common value in whichever of those two columns gives fewer outliers. ``n_strays``
    is the bucket's outlier count.
    """

    def count_outliers(grouped: DataFrame, column: str) -> DataFrame:
        counts = grouped.groupBy("bucket", column).count()
        n_outliers = (F.sum("count") - F.max("count")).alias(f"outside_{column}")
        return counts.groupBy("bucket").agg(
            F.max_by(column, "count").alias(f"main_{column}"), n_outliers
        )

    def flag_outliers() -> DataFrame:
        grouped = materialize(_remap_groups(members, groups))
        bucket_stats = count_outliers(grouped, "group").join(
            count_outliers(grouped, "rarer"), "bucket"
        )
        bucket_stats = bucket_stats.withColumn(
            "n_strays", F.least("outside_group", "outside_rarer")
        )
        is_outlier = F.expr(
            "IF(n_strays = outside_group, `group` != main_group, rarer != main_rarer)"
        )
        joined = grouped.join(materialize(bucket_stats.where("n_strays > 0")), "bucket")
        return joined.select(*grouped.columns, "n_strays", is_outlier.alias("stray"))

    return materialize_steps(members.sparkSession, flag_outliers)
