"""Tests for order file parsing. All files are synthetic, and many are intentionally malformed."""

import csv
import random
import re

from rainledger.sources.order_files import (
    extract_headers,
    list_order_files,
    read_order_file_contents,
    order_lines,
    parse_order_files,
    read_order_files,
    read_orders,
)
from rainledger.tables import ORDER_FILES
from tests import odd_tables
from tests.compare import assert_rows_equal
from tests.odd_tables import (
    BYTE_ORDER_MARK,
    CSV_HEADER,
    create_dataframe,
    write_order_files,
)

COLUMN_BIT_WIDTHS = {"categoryID": 64, "productID": 64, "amount": 32}


def parse_integer(text, bits):
    if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1):
        return int(text)
    return None


def parse_with_python(files):
    for name, text in files:
        lines = re.split(r"\r?\n", text.removeprefix(BYTE_ORDER_MARK))
        reader = csv.DictReader([row for row in lines if row.strip(" ")], restval="")
        if set(COLUMN_BIT_WIDTHS) <= set(reader.fieldnames or ()):
            for line_number, row in enumerate(reader, 1):
                yield name, line_number, *(
                    parse_integer(row[column], bits)
                    for column, bits in COLUMN_BIT_WIDTHS.items()
                )


def generate_random_csv(rng):
    def format_field(text):
        must_quote = "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else text
        )

    values = [
        "1",
        " 22 ",
        "-3",
        "+4",
        "",
        "two",
        "2.5",
        str(2**31),
        str(2**63),
        'a,"b",c',
        "雨,1",
    ]
    columns = [
        *COLUMN_BIT_WIDTHS,
        *rng.sample(["note", "a,b", "Amount", ""], rng.randint(0, 2)),
    ]
    rows = [rng.sample(columns, len(columns) - (rng.random() < 0.1))]
    rows += [rng.choices(values, k=rng.randint(0, 6)) for _ in range(rng.randint(0, 6))]
    line_endings = ["\n", "\r\n", "\n  \n"]
    text = "".join(
        ",".join(map(format_field, row)) + rng.choice(line_endings) for row in rows
    )
    return rng.choice(["", BYTE_ORDER_MARK, "\n"]) + rng.choice(
        [text, text.rstrip("\r\n")]
    )


def test_parsing_matches_csv_module(spark):
    rng = random.Random(0)
    files = [
        *odd_tables.ORDER_FILES,
        *((f"r{n}.csv", generate_random_csv(rng)) for n in range(500)),
    ]
    lines_df = order_lines(
        parse_order_files(create_dataframe(spark, ORDER_FILES, files))
    )
    assert_rows_equal(lines_df, parse_with_python(files))


def test_long_files_and_fields_are_not_truncated(spark):
    note = '"' + 'a,""' * 200_000 + '"'
    files = [
        ("wide.csv", f"note,{CSV_HEADER}{note},1,2,3"),
        ("long.csv", CSV_HEADER + "".join(f"1,{n},1\n" for n in range(1, 50_001))),
    ]
    lines_df = order_lines(
        parse_order_files(create_dataframe(spark, ORDER_FILES, files))
    )
    expected = [
        ("wide.csv", 1, 1, 2, 3),
        *(("long.csv", n, 1, n, 1) for n in range(1, 50_001)),
    ]
    assert_rows_equal(lines_df, expected)


def test_reports_missing_columns_for_unreadable_files(odd):
    report_df = extract_headers(parse_order_files(odd.read(ORDER_FILES)))
    assert report_df.count() == len(odd_tables.ORDER_FILES)
    assert_rows_equal(
        report_df.filter("NOT readable").select("file_name", "missing_columns"),
        [
            ("empty.CSV", "categoryID,productID,amount"),
            ("semicolons.csv", "categoryID,productID,amount"),
            ("misspelt.csv", "productID,amount"),
        ],
    )


def test_directory_matches_table_including_empty_files_and_unusual_names(
    spark, tmp_path
):
    write_order_files(tmp_path, dict(odd_tables.ORDER_FILES))
    assert_rows_equal(read_order_files(spark, str(tmp_path)), odd_tables.ORDER_FILES)
    assert_rows_equal(
        read_orders(spark, str(tmp_path)), parse_with_python(odd_tables.ORDER_FILES)
    )


def test_empty_directory_has_no_orders(spark, tmp_path):
    assert read_order_files(spark, str(tmp_path)).count() == 0


def test_listing_is_paginated_and_deleted_file_reads_as_empty(spark, tmp_path):
    orders_dir = tmp_path / "new orders 100%"
    write_order_files(orders_dir, {f"{n}.csv.gz": str(n) for n in range(5)})
    listing_df = list_order_files(spark, str(orders_dir), page=2)
    (orders_dir / "0.csv.gz").unlink()
    expected = [("0.csv.gz", ""), *((f"{n}.csv.gz", str(n)) for n in range(1, 5))]
    assert_rows_equal(read_order_file_contents(listing_df, str(orders_dir)), expected)
