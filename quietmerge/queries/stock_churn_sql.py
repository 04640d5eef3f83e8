"""SQL equivalents of the ``stock_churn`` queries, computed exactly."""

from quietmerge.queries.sql_fragments import BY_STOCK_KEY, stock_trace

_PARTITION_EXPRESSIONS = {
    "depot": "depot_id",
    "product": "(product_id % 256 + 256) % 256",
    "created": "created::DATE",
}


def _partition_rewrites_sql(layout: str, partition_expr: str) -> str:
    return f"""
SELECT '{layout}' AS layout,
    (SELECT count(DISTINCT {partition_expr}) FROM stock_levels) AS partition_count,
    count(*) AS blind_rewrites, count(*) FILTER (has_change) AS gated_rewrites,
    coalesce(sum(part_rows), 0)::BIGINT AS blind_rows,
    coalesce(sum(part_rows) FILTER (has_change), 0)::BIGINT AS gated_rows
FROM (
    SELECT part, part_rows, time_bucket(INTERVAL 4 HOUR, written_at),
        bool_or(is_change) AS has_change
    FROM traced JOIN (
        SELECT *, {partition_expr} AS part, count(*) OVER (PARTITION BY {partition_expr}) AS part_rows
        FROM stock_levels
    ) USING (depot_id, product_id)
    GROUP BY ALL
)
"""


WRITER_NO_OP_REPORT = f"""
WITH {stock_trace(from_levels=True)}
SELECT writer, count(*) AS writes, count(*) FILTER (NOT is_change) AS no_ops,
    no_ops / writes AS no_op_share,
    count(DISTINCT [depot_id, product_id]) FILTER (NOT is_change) AS no_op_keys
FROM traced GROUP BY writer
"""

STOCK_FLIP_FLOPS = f"""
WITH {stock_trace(from_levels=True)},
reverts AS (
    SELECT depot_id, product_id,
        lag(writer) OVER by_key AS undone_writer, writer AS reverting_writer
    FROM traced WHERE is_change
    WINDOW by_key AS ({BY_STOCK_KEY})
    QUALIFY written_at <= lag(written_at) OVER by_key + INTERVAL 24 HOUR
        AND state IS NOT DISTINCT FROM lag(state_before) OVER by_key
)
SELECT undone_writer, reverting_writer, count(*) AS reverts,
    count(DISTINCT [depot_id, product_id]) AS key_count
FROM reverts GROUP BY undone_writer, reverting_writer
"""

STOCK_WRITE_AMPLIFICATION = f"WITH {stock_trace(from_levels=True)}" + "UNION ALL".join(
    _partition_rewrites_sql(layout, expr)
    for layout, expr in _PARTITION_EXPRESSIONS.items()
)

HOT_KEYS_ESTIMATE = """
SELECT depot_id, product_id, count(*) AS rows_estimate FROM stock_writes
GROUP BY depot_id, product_id HAVING 1000 * count(*) >= (SELECT count(*) FROM stock_writes)
"""
