"""Small edge-case datasets for every input table.

All messages, stations, orders and log lines are synthetic, and many are intentionally
malformed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rainledger import tables
from rainledger.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
# The sites export these two columns as 32-bit integers.
_EXPORTED_AS_INT = ("inventory", "amount")

RECEIVED_AT = datetime(2025, 3, 9, 7, 30, tzinfo=timezone.utc)
LONG_ID = "x" * 31
KELVIN_SIGN = "\N{KELVIN SIGN}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
CSV_HEADER = "categoryID,productID,amount\n"


def arrow(schema: Table | str, rows: Iterable[tuple]) -> pa.Table:
    types = (schema if isinstance(schema, Table) else Table("rows", schema)).types
    arrow_schema = pa.schema(
        (column, _ARROW_TYPES[sql_type]) for column, sql_type in types.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows))


def write(output_dir: Path, rows_by_table: Mapping[Table, Iterable[tuple]]) -> str:
    """Write each table as a Parquet export and return the output directory."""
    for table, rows in rows_by_table.items():
        schema = table.schema
        for column in _EXPORTED_AS_INT:
            schema = schema.replace(f"{column} bigint", f"{column} int")
        pq.write_table(arrow(schema, rows), output_dir / f"{table.name}.parquet")
    return str(output_dir)


def write_order_files(output_dir: Path, files: Mapping[str, str]) -> None:
    output_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (output_dir / name).write_bytes(text.encode())


def payload(
    station_id="CA000000001", date=20200101, value=10, variable="PRCP", **extra_fields
) -> str:
    fields = {
        "StationId": station_id,
        "Date": date,
        "Variable": variable,
        "Value": value,
        **extra_fields,
    }
    return json.dumps(fields, ensure_ascii=False)


def messages(
    payloads: Iterable[str | None], topic: str = "CA", start: int = 0
) -> list[tuple]:
    return [
        (topic, 0, offset, RECEIVED_AT, None, text)
        for offset, text in enumerate(payloads, start)
    ]


def format_station_line(
    station_id: str, latitude: str, longitude: str, elevation: str
) -> str:
    return f"{station_id:<11} {latitude:>8} {longitude:>9} {elevation:>6}    FORÊT"


STATION_LINES = [
    format_station_line("CA000000001", "49.2500", "-123.4567", "199.9"),
    format_station_line("CA000000002", "90.0000", "180.0000", "200.0"),
    format_station_line("CA000000002", "90.0000", "180.0000", "200.0"),
    format_station_line("TZ000000001", "-6.8000", "39.2800", "-150.0"),
    format_station_line("TZ000000001", "-6.9000", "39.2800", "-250.0"),
    format_station_line("TZ000000002", "n/a", "NaN", ""),
    format_station_line(
        "XA00000000\N{CLOUD WITH RAIN}", "91.0000", "-180.1000", "-999.9"
    ),
    format_station_line("XA 1", "Infinity", "1d", "0x1p3"),
    "XB000000001  12.5",
    "",
]

MESSAGES = [
    *messages(
        [
            payload(value=10),
            payload(value=10),
            payload(value=20, ObsTime="0700"),
            payload(date=20200229, value=60, note="雨" * 3000),
            payload(date=20210229, value=5),
            payload(date=2021023, value=7),
            payload(date="20200101", value=9),
            payload(date=19891231, value=-9999),
            payload(date=19900101, value=None),
            payload(date=19900101, value="7"),
            payload(date=19900102, value=7.5),
            payload(date=19900103, value=2**31),
            payload(value=99, Q_Flag="X"),
            payload(value=99, Q_Flag=""),
            payload(value=1, variable="prcp"),
            payload(value=2, variable="PRCP "),
            payload(value=3, variable="TMAX", note="PRCP"),
            payload("CA000000002", value=2**31 - 1, Q_Flag=None),
            payload("CA000000002", value=3).replace("PRCP", "\\" + "u0050RCP"),
            payload("ca000000001", value=4),
            payload("CA000000009", value=6),
            payload(None, value=8),
            payload("", value=1),
            payload("C", value=1),
            payload().lower(),
            payload()[:-1],
            f"[{payload()}]",
            "PRCP,10",
            "",
            None,
        ]
    ),
    *messages(
        [payload("TZ000000001", value=30), payload("TZ000000002", value=0)], "TZ"
    ),
    *messages([payload(value=10), payload(STATION_LINES[6][:11], value=12)], "XA"),
    *messages([payload(value=1000)], "ca"),
]

_STATION_COORDINATES = (" 49.2500", "-123.456", " 199.9")
STATION_BATCHES = [
    ("CA000000001", "CA", 2020, 30, 2, *_STATION_COORDINATES, 3),
    ("CA000000001", "CA", 2020, 60, 1, *_STATION_COORDINATES, 4),
    ("CA000000001", "CA", 1949, 900, 150, *_STATION_COORDINATES, 3),
    ("CA000000001", "CA", 1950, 300, 75, *_STATION_COORDINATES, 4),
    ("CA000000001", "CA", 1950, 300, 75, *_STATION_COORDINATES, 4),
    ("CA000000001", "CA", 1951, 900, 149, *_STATION_COORDINATES, 5),
    ("CA000000001", "CA", 1952, 1600, 200, *_STATION_COORDINATES, 5),
    ("CA000000001", "CA", 1953, None, 200, *_STATION_COORDINATES, 5),
    ("CA000000001", "CA", None, None, 0, *_STATION_COORDINATES, 5),
    ("CA000000001", "CA", 1952, 1600, 200, "49.2500 ", "-123.456", "-250.0", 5),
    ("TZ000000002", "TZ", 2000, 150, 150, "     n/a", "", "      ", 3),
]

COUNTRY_BATCHES = [
    ("CA", 2020, 30, 2, 3),
    ("CA", 2020, 60, 1, 4),
    ("CA", 1989, 5, 1, 4),
    ("CA", 1990, None, 0, 4),
    ("TZ", 2020, 10, 1, 3),
    ("TZ", 2020, 10, 1, 3),
    ("tz", 2020, 7, 0, 3),
    (None, 2020, 2, 1, 5),
    (None, None, 4, 2, 5),
]

SITES = [(1, "north"), (2, "south"), (3, "north"), (4, "idle")]

INVENTORY = [
    ("north", 1, 10),
    ("north", 2, 5),
    ("north", 3, None),
    ("north", 4, -2),
    ("north", 5, 7),
    ("north", 2**40, 3),
    ("south", 1, 4),
    ("south", 5, 9),
    ("North", 1, 1),
]

LEDGER = [
    ("old", "north", 5, 1),
    ("old", "north", 5, 1),
    ("old", "south", 5, 0),
    ("half", "north", 5, None),
    ("done", "south", 5, 2),
    ("refused", "north", 4, 1),
    (LONG_ID, "north", 77, -1),
]

# Each order's lines as (category, product, amount).
ORDERS = {
    "t01.csv": [(1, 1, 6), (2, 1, 2)],
    "t02.csv": [(1, 2, 6), (2, 1, 1)],
    "t03.csv": [(3, 1, 4), (2, 1, 2)],
    "t04.csv": [(1, 1, 1)],
    "t05.csv": [(1, 2, 1), (3, 2, 1)],
    "t06.csv": [(9, 1, 1), (None, 1, 1), (1, 99, 0)],
    "t07.csv": [(1, 99, 1), (1, None, None)],
    "t08.csv": [(1, 2, 3), (1, 2, None)],
    "t09.csv": [(1, 2, 5)],
    "t10.csv": [(1, 3, 1), (1, 4, 1), (2, 5, 2_000_000_000)],
    "10.csv": [(1, 2**40, 2)],
    "2.csv": [(1, 2**40, 2)],
    "x-2.csv": [(1, 5, 4)],
    "x.CSV": [(1, 5, 3)],
    "x.csv": [(1, 5, 1)],
    "old.csv": [(1, 5, 1)],
    "abc": [(2, 5, 1)],
    f"{LONG_ID}.csv": [(2, 5, 1)],
    # These two names are in code point order; sorting by UTF-16 code unit would reverse them.
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}.csv": [(2, 5, 5)],
    "\N{PACKAGE}" * 30 + ".csv": [(2, 5, 5)],
}


def order_lines(orders: Mapping[str, list[tuple]]) -> list[tuple]:
    return [
        (name, n, *line)
        for name, lines in orders.items()
        for n, line in enumerate(lines, 1)
    ]


def csv_text(lines: Iterable[tuple]) -> str:
    rows = (
        ",".join("" if value is None else str(value) for value in line)
        for line in lines
    )
    return CSV_HEADER + "\n".join(rows)


EDGE_CASE_FILES = {
    "empty.CSV": "",
    "empty.csv": CSV_HEADER,
    "header only.csv": CSV_HEADER.strip(),
    "semicolons.csv": "categoryID;productID;amount\n2;5;1\n",
    "misspelt.csv": "categoryID, productID,Amount\n2,5,1\n",
    "a+b 100%.csv": f'{BYTE_ORDER_MARK}\r\n  \r\n"amount",note,productID,categoryID\r\n'
    '" +1 ","one, ""two"", three", 05 ,"2"\r\n\r\n',
    "numbers.csv": f"{CSV_HEADER}2,5,two\n2,5,2.5\n2,5,{2**31}\n{2**63},{2**63 - 1},-0\n"
    "2,5\n,\n1\t,\N{ARABIC-INDIC DIGIT THREE},1 1",
}
ORDER_FILES = [
    *((name, csv_text(lines)) for name, lines in ORDERS.items()),
    *EDGE_CASE_FILES.items(),
]

INTERRUPTED_ORDERS = [
    ("half", 1, 5, 2),
    ("half", 2, 5, 3),
    ("half", 2, 5, 3),
    ("done", 2, 5, 2),
    ("none", 1, 2, 2_000_000_000),
    ("none", 3, 2, 2_000_000_000),
    ("none", 1, 3, 1),
    ("none", 9, 1, 1),
    ("none", 1, 99, 1),
]

REQUESTS = [
    (9, "r9", "north", 1, "restock", 2),
    (9, "r9", "north", 1, "restock", 2),
    (12, "d12", "north", 5, "delete", None),
    (4, None, "south", 1, "restock", 3),
    (5, "r5", "east", 1, "restock", 0),
    (6, "r6", "north", 3, "restock", 8),
    (7, "d7", "north", 77, "delete", None),
    (8, "d8", "north", 3, "delete", -1),
    (20, "r20", "north", 1, "restock", -1),
    (21, "r21", "north", 1, "restock", None),
    (22, "r22", "north", 1, "RESTOCK", 50),
    (23, "r23", None, 1, "restock", 50),
    (24, "r24", "north", None, "delete", None),
    (25, "r25", "north", 1, None, 50),
    (1, "r1", "north", 1, "restock", 99),
    (11, "r11", "north", 5, "restock", 6),
]


def _make_dst_timestamp(hour: int, second: int = 0, microsecond: int = 0) -> datetime:
    """Return a naive timestamp on the day DST starts (02:00 to 03:00) in the test time zone."""
    return datetime(2025, 3, 9, hour, 0, second, microsecond)


AUDIT_LOG = [
    ("north", 1, _make_dst_timestamp(1), "ProductsOrdered", "old", 5, "insert", "a"),
    ("north", 1, _make_dst_timestamp(1), "ProductsOrdered", "old", 5, "insert", "a"),
    (
        "north",
        2,
        _make_dst_timestamp(4),
        "productsInventory",
        "old",
        5,
        "UPDATE",
        "inventory=7 inventory=8",
    ),
    (
        "north",
        3,
        _make_dst_timestamp(2),
        "ProductsInventory",
        "half",
        1,
        "insert",
        "inventory=10",
    ),
    (
        "north",
        4,
        _make_dst_timestamp(2, 18, 666_999),
        "ProductsInventory",
        "half",
        1,
        "update",
        "inventory=-3",
    ),
    ("north", 5, None, "ProductsInventory", "timeless", 1, "update", "Inventory=10"),
    ("north", 6, None, "ProductsInventory ", None, 1, "update", "inventory=10"),
    (
        "north",
        7,
        None,
        "ProductsInventory",
        None,
        3,
        "update",
        f"inventory={10**18} inventory=0",
    ),
    ("north", 8, None, f"Loc{KELVIN_SIGN}s", LONG_ID, 77, "rollback", "é" * 2501),
    ("north", 9, None, None, None, None, None, "é" * 2500),
    ("north", 10, None, "Locks", None, 4, "read", None),
    ("south", 1, _make_dst_timestamp(5), "PRODUCTSORDERED", "done", 5, "Insert", "b"),
    (
        "south",
        2,
        _make_dst_timestamp(5, 18, 667_000),
        "ProductsOrdered",
        "done",
        5,
        "insert",
        "b",
    ),
    ("south", 3, _make_dst_timestamp(6), "ProductsOrdered", "ghost", 1, "insert", "c"),
    ("south", 4, _make_dst_timestamp(1), "ProductsOrdered", "old", None, "insert", "d"),
]

ROWS = {
    tables.MESSAGES: MESSAGES,
    tables.STATION_LINES: [(line,) for line in STATION_LINES],
    tables.STATION_BATCHES: STATION_BATCHES,
    tables.COUNTRY_BATCHES: COUNTRY_BATCHES,
    tables.CATEGORY_SITES: SITES,
    tables.ORDER_FILES: ORDER_FILES,
    tables.ORDER_LINES: order_lines(ORDERS),
    tables.INVENTORY: INVENTORY,
    tables.LEDGER: LEDGER,
    tables.LOG: AUDIT_LOG,
    tables.INTERRUPTED_ORDERS: INTERRUPTED_ORDERS,
    tables.STOCK_REQUESTS: REQUESTS,
}
