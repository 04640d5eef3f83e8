"""SQL fragments shared by the reference queries, including CTEs for the cleaned inputs."""

from __future__ import annotations

from collections.abc import Sequence


def differs(left: str, right: str, columns: Sequence[str]) -> str:
    """Build a null-safe predicate that is true if two aliased rows differ in any of ``columns``."""
    return (
        "("
        + " OR ".join(f"{left}.{c} IS DISTINCT FROM {right}.{c}" for c in columns)
        + ")"
    )


def conditional_columns(
    condition: str, then_alias: str, else_alias: str, columns: Sequence[str]
) -> str:
    """Select ``columns`` from ``then_alias`` if ``condition`` is true, else from ``else_alias``."""
    return ", ".join(
        f"if({condition}, {then_alias}.{c}, {else_alias}.{c}) AS {c}" for c in columns
    )


def prefixed_columns(alias: str, prefix: str, columns: Sequence[str]) -> str:
    """Select ``columns`` from ``alias``, prepending ``prefix`` to each output name."""
    return ", ".join(f"{alias}.{c} AS {prefix}{c}" for c in columns)


def live_orders(entry_filter: str = "true") -> str:
    """Select each order's latest entry matching ``entry_filter``, then drop cancelled orders."""
    return f"""(
    SELECT * FROM order_entries WHERE {entry_filter}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY entry_id DESC) = 1
        AND cancelled IS NOT TRUE
)"""


def stock_trace(from_levels: bool) -> str:
    """Build the CTEs ``events`` (states per key) and ``traced`` (writes with their prior state)."""
    return f"""events AS (
    SELECT DISTINCT depot_id, product_id, written_at, write_id, arrived_at, writer, op,
        CASE WHEN op <> 'delete' THEN struct_pack(on_hand, reserved, shelf) END AS state
    FROM stock_writes
    UNION ALL
    SELECT depot_id, product_id, '-infinity'::TIMESTAMP, NULL, '-infinity'::TIMESTAMP, NULL, NULL,
        struct_pack(on_hand, reserved, shelf)
    FROM stock_levels WHERE {from_levels}
),
traced AS (
    SELECT *, state IS DISTINCT FROM state_before AS is_change
    FROM (
        SELECT *, lag(state) OVER ({BY_STOCK_KEY}) AS state_before FROM events
    )
    WHERE write_id IS NOT NULL
)"""


BY_STOCK_KEY = "PARTITION BY depot_id, product_id ORDER BY written_at, write_id"

STAGED = """source AS (
    SELECT * FROM catalog_staged WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
)"""

DELIVERIES = """delivered AS (
    SELECT *, dense_rank() OVER (ORDER BY delivered_at) AS step
    FROM catalog_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivered_at, id ORDER BY line_no DESC) = 1
),
steps AS (SELECT DISTINCT step, delivered_at FROM delivered)"""

DELIVERY_CHANGES = f"""{DELIVERIES},
states AS (FROM delivered UNION ALL BY NAME SELECT *, 0 AS step FROM catalog_stored),
feed AS (
    SELECT steps.delivered_at, coalesce(n.id, o.id) AS id,
        CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete'
            ELSE 'update' END AS op,
        {conditional_columns("n.id IS NULL", "o", "n", ["field1", "field2", "category", "price", "modified"])}
    FROM states o
    FULL JOIN delivered n ON n.id = o.id AND n.step = o.step + 1
    JOIN steps ON steps.step = coalesce(n.step, o.step + 1)
    WHERE {differs("o", "n", ["id", "field1", "field2", "category", "price"])}
)"""

STOCK_VERSIONS = f"""{stock_trace(from_levels=False)},
versions AS (
    SELECT depot_id, product_id, write_id, state.on_hand, state.reserved, state.shelf,
        written_at AS valid_from, lead(written_at) OVER ({BY_STOCK_KEY}) AS valid_to
    FROM traced WHERE is_change
    QUALIFY op <> 'delete'
)"""
