"""Segment words into the pieces of a SentencePiece model, using a join and an array aggregation.

Every substring of a word up to the longest piece's length is joined to the piece table. The matches
are the edges of the word's lattice, and ``aggregate`` runs the Viterbi algorithm over them.

For a unigram model, a path's cost is the sum of its negated scores. A BPE model's scores are merge
ranks, and summing them would not reproduce its encoding. Instead, a path's cost is the sorted list
of all the merges that build its pieces. BPE always applies the best remaining merge, the leftmost
on a tie, so its result is the path with the lexicographically smallest list, which the same
recurrence finds. Two characters are never split if their merge outranks every competing merge for
either of them, so edges that start or stop between them are pruned.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quietmerge.llm.piece_model import PieceModel
from quietmerge.sources.files import Folder
from quietmerge.sources.scratch import create_scratch_folder

# Each edge is packed into one long, so that edges are cheap to collect and sort by end position.
# From high to low bits: stop position, start position, label. The label is a piece id or, for an
# out-of-vocabulary character, the vocabulary size plus its code point.
_START_SHIFT = 32
_STOP_SHIFT = 48

_NO_MERGE = 2**31 - 1


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the token ids of each ``word``.

    The words must be distinct, non-empty and shorter than ``piece_model.MAX_POSITIONS``. Only the
    model's pieces are broadcast, and rows that are partitioned by word are not shuffled.
    """
    spark = words.sparkSession
    cost_type = pa.int32() if model.is_bpe else pa.float64()
    pieces = _create_model_table(
        spark, piece=pa.array([*model.pieces]), id=pa.array([*model.pieces.values()])
    )
    costs = _create_model_table(
        spark, costs=pa.array([model.costs], pa.list_(pa.list_(cost_type)))
    )
    max_piece_length = max(map(len, model.pieces))
    start = F.col("start")
    stop = F.col("stop")
    length = F.length("word")
    label = F.coalesce("id", F.ascii("piece") + len(model.costs))
    ids = _ids(_best_path(F.col("edges"), length, F.col("costs"), model), model)
    boundaries = words.withColumn("stop", F.explode(F.sequence(F.lit(1), length)))
    return (
        (_prune_boundaries(boundaries, model) if model.is_bpe else boundaries)
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.greatest(stop - max_piece_length, F.lit(0)), stop - 1)
            ),
        )
        .withColumn("piece", F.substring("word", start + 1, stop - start))
        .join(F.broadcast(pieces), "piece", "left")
        .where(F.isnotnull("id") | (stop == start + 1))
        .groupBy(*words.columns)
        .agg(
            F.sort_array(F.collect_list(_pack_edge(start, stop, label))).alias("edges")
        )
        .withColumn("costs", costs.scalar())
        .select(*words.columns, ids.alias("ids"))
    )


def _prune_boundaries(boundaries: DataFrame, model: PieceModel) -> DataFrame:
    """Drop each ``stop`` that lies between two characters that BPE is guaranteed to merge.

    A competing merge builds a piece that ends with the two characters before the stop, or one that
    begins with the two after it.
    """
    pair_ranks = {}
    suffix_ranks = defaultdict(lambda: _NO_MERGE)
    prefix_ranks = defaultdict(lambda: _NO_MERGE)
    for piece, piece_id in model.pieces.items():
        if len(piece) > 1:
            rank = model.costs[piece_id][-1]
            suffix_ranks[piece[-2:]] = min(suffix_ranks[piece[-2:]], rank)
            prefix_ranks[piece[:2]] = min(prefix_ranks[piece[:2]], rank)
            if len(piece) == 2:
                pair_ranks[piece] = rank
    ranks_by_column = {"left": suffix_ranks, "own": pair_ranks, "right": prefix_ranks}
    for offset, (name, ranks) in enumerate(ranks_by_column.items(), -1):
        pairs = pa.array([*ranks], pa.string())
        best_ranks = pa.array([*ranks.values()], pa.int32())
        table = F.broadcast(
            _create_model_table(
                boundaries.sparkSession, pair=pairs, **{name: best_ranks}
            )
        )
        pair = F.substring("word", F.col("stop") + offset, 2)
        boundaries = boundaries.join(table, pair == F.col("pair"), "left").drop("pair")
    left_rank = F.when(F.col("stop") > 1, F.col("left"))
    return boundaries.where(
        F.isnull("own")
        | (F.col("own") >= F.least(left_rank, "right", F.lit(_NO_MERGE)))
    )


def _create_model_table(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    """Load model data via a scratch Parquet file. A literal would add megabytes to every plan."""
    buffer = pa.BufferOutputStream()
    folder = Folder(spark, create_scratch_folder(spark, "model"))
    table = pa.table(columns)
    pq.write_table(table, buffer)
    folder.write_bytes("rows.parquet", buffer.getvalue().to_pybytes())
    return spark.read.schema(from_arrow_schema(table.schema)).parquet(folder.path)


def _best_path(
    edges: Column, length: Column, costs: Column, model: PieceModel
) -> Column:
    """Return the edges of the lowest-cost path.

    The forward pass finds the ``cost`` and last ``edge`` of the best path to each position, or null
    if no path ends there. The backward pass follows those edges back from the end.

    ``costs`` must be referenced only once so that Catalyst inlines it into ``aggregate``. Otherwise
    it copies the whole table into every row.
    """

    def extend_path(best_steps: Column, edge: Column) -> Column:
        path_cost = best_steps[_edge_start(edge)]["cost"]
        edge_cost = F.get(costs, _edge_label(edge))
        if not model.is_bpe:
            return _make_step(
                F.array(path_cost[0] + F.coalesce(edge_cost[0], F.lit(0.0))), edge
            )
        offset_merges = F.transform(edge_cost, lambda merge: merge + _edge_start(edge))
        merges = F.sort_array(F.flatten(F.array(path_cost, offset_merges)))
        return _make_step(
            F.when(_edge_start(edge) + 1 < F.size(best_steps), merges).otherwise(
                path_cost
            ),
            edge,
        )

    def forward_step(best_steps: Column, position: Column) -> Column:
        incoming_edges = F.filter(
            edges,
            lambda edge: (_edge_stop(edge) == position)
            & F.isnotnull(best_steps[_edge_start(edge)]),
        )
        return F.array_append(
            best_steps,
            F.array_min(F.transform(incoming_edges, partial(extend_path, best_steps))),
        )

    def backtrack(path: Column, edge: Column) -> Column:
        is_predecessor = _edge_stop(edge) == F.coalesce(
            _edge_start(F.get(path, 0)), length
        )
        return F.when(is_predecessor, F.array_prepend(path, edge)).otherwise(path)

    # Every merge list ends with a max-value sentinel, so that a list sorts before its own prefix.
    initial_cost = _NO_MERGE if model.is_bpe else 0.0
    initial_step = _make_step(F.array(F.lit(initial_cost)), F.lit(None).cast("long"))
    best_steps = F.aggregate(
        F.sequence(F.lit(1), length.cast("long")), F.array(initial_step), forward_step
    )
    return F.aggregate(
        F.reverse(best_steps["edge"]), F.array().cast("array<long>"), backtrack
    )


def _make_step(cost: Column, edge: Column) -> Column:
    return F.struct(cost.alias("cost"), edge.alias("edge"))


def _pack_edge(start: Column, stop: Column, label: Column) -> Column:
    stop_bits = F.shiftleft(stop.cast("long"), _STOP_SHIFT)
    return stop_bits + F.shiftleft(start.cast("long"), _START_SHIFT) + label


def _edge_stop(edge: Column) -> Column:
    return F.shiftright(edge, _STOP_SHIFT)


def _edge_start(edge: Column) -> Column:
    return F.shiftright(edge, _START_SHIFT).bitwiseAND(0xFFFF).cast("int")


def _edge_label(edge: Column) -> Column:
    return edge.bitwiseAND(0x7FFFFFFF).cast("int")


def _ids(path: Column, model: PieceModel) -> Column:
    """Return a path's token ids, with UTF-8 byte fallback for out-of-vocabulary characters."""
    vocab_size = len(model.costs)

    def edge_to_ids(edge: Column) -> Column:
        label = _edge_label(edge)
        character = F.decode(
            F.unhex(F.lpad(F.hex(label - vocab_size), 8, "0")), "UTF-32"
        )
        hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
        byte_ids = F.transform(
            hex_bytes, lambda x: F.conv(x, 16, 10).cast("int") + model.first_byte_id
        )
        return F.when(label < vocab_size, F.array(label)).otherwise(byte_ids)

    return F.flatten(F.transform(path, edge_to_ids))
