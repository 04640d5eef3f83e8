"""Generate small, synthetic versions of the retail tables that exercise edge cases.

Values are sampled from small pools so that ties, duplicates, nulls and boundary values often co-occur.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quietmerge.queries.tables import SCHEMAS

IDS = [-7, 0, *range(1, 22), 2**40]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "a\t",
    "NULL",
    "\\N",
    'x,"y"\\',
    "1\n2\r\n",
    "é",
    "e\u0301",
]
CATEGORIES = [
    None,
    "",
    "ab",
    "AB",
    "a/b=%20",
    "null",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]
PRICES = [
    None,
    Decimal("0.00"),
    Decimal("-0.50"),
    Decimal("12.50"),
    Decimal("9999999999.99"),
]
COUNTS = [None, 0, 5, -3, 2**31 - 1]
DEPOTS = [-3, -4, 0, 1, 2]
PRODUCTS = [-7, 1, 2, 257, 2**40]

# Every time boundary used by the queries, plus an hour that falls in a DST gap in some time zones.
TIMESTAMPS = [
    datetime(2024, 3, day, hour) + timedelta(microseconds=offset)
    for day, hour in [
        (1, 0),
        (8, 0),
        (9, 2),
        (10, 2),
        (15, 0),
        (21, 0),
        (22, 0),
        (27, 0),
        (29, 0),
    ]
    for offset in (-1, 0, 1)
]
DELIVERY_TIMES = [datetime(2024, 3, 1, hour) for hour in (4, 8, 13, 16)] + [
    datetime(2024, 3, 10, 2, 30, 0, 250)
]

# Synthetic, deliberately malformed CSV records.
MALFORMED_RECORDS = [
    "",
    "id,field1,field2,category,price,modified",
    "1,a,b,c,1.00",
    "1,a,b,c,1.00,,",
    '2,5" pipe,b,c,1.00,',
    '3,"never closed,b,c,1.00,',
    '4,"a"b,b,c,1.00,',
    "5,a,b,c,1.00,\n6,a,b,c,1.00,",
    "7,a,b,c,1.00,\r",
    "9223372036854775808,a,b,c,1.00,",
    " 8,a,b,c,1.00,",
    "٨,a,b,c,1.00,",
    "9,a,b,c,1.005,",
    '9,a,b,c,"",',
    "10,a,b,c,1,2023-02-29 00:00:00",
    "10,a,b,c,1,2024-03-01 24:00:00",
    "10,a,b,c,1,0000-01-01 00:00:00",
    '11,a,b,c,"1\n",',
]

# Synthetic lines that start, continue, end or corrupt multiline CSV records when randomly ordered.
FILE_LINES = [
    "",
    "1,a,b,c,1.00,",
    '2,"a""",b\r,c,,"t"\r',
    '3,a,"opens',
    'closes",c,1.00,\r',
    '",b,c,"',
    '",b,',
    ',,",,,',
    'inner ""quotes"", only',
    '4,5" pipe,b,c,1.00,',
    '5,"',
]


def write_edge_case_tables(
    output_dir: Path, seed: int = 0, empty: bool = False
) -> None:
    """Write all tables as Parquet files. Requires an active SparkSession."""
    for name, rows in _RowGenerator(seed).tables().items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist([] if empty else rows, schema)
        pq.write_table(table, output_dir / f"{name}.parquet")


class _RowGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        catalog = [self.product(product_id) for product_id in self.sample(IDS, 18)]
        notes = [self.note(note_id) for note_id in self.sample(IDS, 22)]
        return {
            "catalog_stored": catalog,
            "catalog_staged": self.numbered("line_no", self.delivery(catalog)),
            "catalog_snapshots": self.numbered("line_no", self.snapshots(catalog)),
            "catalog_csv": self.numbered("line_no", self.csv_records(catalog)),
            "source_feeds": self.numbered(
                "row_no", [self.feed_row() for _ in range(60)]
            ),
            "spec_revisions": self.spec_revisions(),
            "notes": notes,
            "note_images": self.numbered("image_no", self.note_images(notes)),
            "customer_addresses": [self.customer(customer_id) for customer_id in IDS],
            "stock_levels": self.numbered("row_no", self.stock_levels()),
            "stock_writes": self.stock_writes(),
            "order_entries": self.numbered(
                "entry_id", [self.order() for _ in range(150)]
            ),
            "lineitem": [
                {
                    "l_orderkey": self.choice(IDS),
                    "l_linenumber": self.choice([None, 1, 2, 3]),
                }
                for _ in range(60)
            ],
            "catalog_file_lines": self.numbered("line_no", self.file_lines()),
        }

    def numbered(self, column: str, rows: list[dict]) -> list[dict]:
        numbers = self.sample(range(-5, 3 * len(rows)), len(rows))
        return [row | {column: number} for row, number in zip(rows, numbers)]

    def row_from(self, **value_pools: list) -> dict:
        return {column: self.choice(values) for column, values in value_pools.items()}

    def nudged(self, row: dict, replacement: dict, probability: float) -> dict:
        return {
            column: replacement[column] if self.random() < probability else row[column]
            for column in row
        }

    def product(self, product_id: int | None) -> dict:
        return self.row_from(
            id=[product_id],
            field1=TEXTS,
            field2=TEXTS,
            category=CATEGORIES,
            price=PRICES,
            modified=[None, *TIMESTAMPS[9:12]],
        )

    def delivery(self, catalog: list[dict], kept: float = 0.9) -> list[dict]:
        sampled_rows = [row for row in catalog if self.random() < kept]
        rows = [self.nudged(row, self.product(row["id"]), 0.15) for row in sampled_rows]
        return (
            rows
            + rows[:2]
            + [self.product(self.choice([None] * 9 + IDS)) for _ in range(5)]
        )

    def snapshots(self, catalog: list[dict]) -> list[dict]:
        null_key_rows = [
            self.product(None) | {"delivered_at": datetime(2024, 3, 1, 12)}
        ]
        return null_key_rows + [
            row | {"delivered_at": delivered_at}
            for delivered_at in DELIVERY_TIMES
            for row in self.delivery(catalog, kept=self.choice([0.5, 0.95, 1.0]))
        ]

    def csv_field(self, value: object) -> str:
        if value is None:
            return self.choice(["", "\\N", '"\\N"'])
        text = (
            f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else str(value)
        )
        is_unquoted = text and not set(text) & set(',"\r\n') and self.random() < 0.7
        return text if is_unquoted else '"' + text.replace('"', '""') + '"'

    def csv_records(self, catalog: list[dict]) -> list[dict]:
        return [
            {"delivered_at": delivered_at, "csv_text": text}
            for delivered_at in DELIVERY_TIMES[2:]
            for text in MALFORMED_RECORDS
            + [
                ",".join(map(self.csv_field, row.values()))
                for row in self.delivery(catalog)
            ]
        ] + [{"delivered_at": DELIVERY_TIMES[0], "csv_text": MALFORMED_RECORDS[1]}]

    def file_lines(self) -> list[dict]:
        return [self.row_from(line_text=FILE_LINES) for _ in range(600)]

    def feed_row(self) -> dict:
        parseable_prices = ["12.5", " 12.5000 ", "-0.005", "0.004999", "999999999.995"]
        return self.row_from(
            feed=["erp", "portal", "legacy", "trial", "ERP", ""],
            sent_at=[None, *TIMESTAMPS[:2]],
            sku=[None, *IDS[:12]],
            price_text=[
                *parseable_prices,
                None,
                "",
                "12,50",
                "1e3",
                "1.",
                "\t1",
                "1\n",
                "1234567890",
            ],
            title=TEXTS[:5],
            details=TEXTS,
            colour=[None, None, "", "red"],
        )

    def spec(self) -> dict:
        attr = {"attr": "a", "val": "1"}
        null_attr = {"attr": "a", "val": None}
        floats = [None, 0.0, -0.0, float("nan"), 0.1 + 0.2, 0.3]
        return self.row_from(
            tags=[None, [], [None], ["a", "b"], ["b", "a"], ["a", "a", "A", ""]],
            attrs=[
                None,
                [],
                [attr, null_attr],
                [null_attr, attr],
                [attr, attr, null_attr],
                [None],
            ],
            dims=[None, self.row_from(width=floats, height=[None], unit=[None, "cm"])],
            weight=floats,
            fragile=[None, True, False],
            launched=[None, date(2024, 2, 29)],
            thumb=[None, b"", b"\x00"],
        )

    def spec_revisions(self) -> list[dict]:
        rows = []
        for product_id, revision_count in zip(IDS, [90, 1, *[4] * 10]):
            spec = self.spec()
            for revision in sorted(self.sample(range(-2, 200), revision_count)):
                spec = self.nudged(spec, self.spec(), 0.25)
                rows.append(spec | {"product_id": product_id, "revision": revision})
        return rows

    def note(self, note_id: int | None) -> dict:
        cutoffs = [datetime(2022, 9, 1), datetime(2023, 9, 1)]
        return self.row_from(
            note_id=[note_id],
            object_id=[None, 1],
            column_id=[None, 1],
            parent_note_id=[None, 99, 100, note_id, *IDS],
            note=[None, "", " ", "a"],
            created=[
                *cutoffs,
                *(cutoff - timedelta(microseconds=1) for cutoff in cutoffs),
            ],
        )

    def note_images(self, notes: list[dict]) -> list[dict]:
        sampled_notes = self.choices(notes, k=40)
        existing_notes = [
            self.nudged(row, self.note(row["note_id"]), 0.1) for row in sampled_notes
        ]
        new_notes = [self.note(self.choice([None, 0, 98, 100, 100])) for _ in range(8)]
        sides = ["inserted"] * 5 + ["deleted"] * 4 + ["Deleted"]
        return [
            row | self.row_from(side=sides, created=[None] + [row["created"]] * 6)
            for row in existing_notes + new_notes
        ]

    def customer(self, customer_id: int) -> dict:
        return self.row_from(
            customer_id=[customer_id],
            city=TEXTS[:5],
            state_abbrev=[None, "", "WA", "WA", "wa", "Or", " wa", "éi", "NY"],
            created=[datetime(2016, 1, 1), *TIMESTAMPS[:2]],
            modified=[None, *TIMESTAMPS[9:12]],
        )

    def stock_values(self) -> dict:
        return self.row_from(on_hand=COUNTS, reserved=COUNTS, shelf=[None, "a", "A "])

    def stock_levels(self) -> list[dict]:
        return [
            {"depot_id": depot_id, "product_id": product_id}
            | self.stock_values()
            | self.row_from(available=COUNTS, created=TIMESTAMPS[:3])
            for depot_id, product_id in self.sample(
                list(product([9, *DEPOTS[1:]], PRODUCTS)), 18
            )
        ]

    def stock_writes(self) -> list[dict]:
        """Generate a skewed log: one hot key has half the writes and one write has many duplicates."""
        keys = list(product(DEPOTS, PRODUCTS))
        states = [
            dict.fromkeys(self.stock_values()),
            self.stock_values(),
            self.stock_values(),
        ]
        writes = [
            dict(
                zip(
                    ["depot_id", "product_id"],
                    self.choice([keys[-1], self.choice(keys)]),
                )
            )
            | self.choice(states)
            | self.row_from(
                written_at=TIMESTAMPS,
                arrived_at=TIMESTAMPS,
                writer=[None, "", "app", "APP"],
                op=["update"] * 4 + ["insert"] * 2 + ["delete", "DELETE"],
            )
            for _ in range(400)
        ]
        writes = self.numbered("write_id", writes)
        return writes + writes[:30] + [writes[-1]] * 150

    def order(self) -> dict:
        return self.row_from(
            order_id=range(70),
            loaded_at=TIMESTAMPS,
            ordered_at=[None, *TIMESTAMPS],
            customer_id=[None, *IDS],
            depot_id=[None, *DEPOTS],
            product_id=[None, 3, *PRODUCTS],
            quantity=COUNTS,
            amount=PRICES,
            cancelled=[None, False, False, True],
        )
