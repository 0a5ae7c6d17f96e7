"""Tests for CSV import and export. All records, including the malformed ones, are synthetic."""

import csv
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.support import (
    assert_same_rows,
    read_shop,
    rows,
    session_settings,
    write_shop,
)
from tillwise.plans.csv_exchange import (
    QUARANTINE_TABLE,
    export_csv_tables,
    load_csv_tables,
)
from tillwise.reports.business import sales_overview
from tillwise.sources import csv_files
from tillwise.sources.csv_files import read_csv_table, read_text_lines, assemble_records
from tillwise.sources.csv_records import header_line, parse_records
from tillwise.sources.schemas import BASE_TABLES, CSV_LINES
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import open_shop
from tillwise.sources.warehouse import Warehouse


def parse_to_rows(spark, dataset, records, *columns):
    lines = spark.createDataFrame(
        [(key, dataset, "file", record) for key, record in enumerate(records)],
        CSV_LINES,
    )
    return rows(parse_records(lines, dataset).orderBy("line_id"), *columns)


def test_parser_preserves_string_values(spark):
    long_text = 'a,"' * 100_000
    names = {
        '"a, b"': "a, b",
        '"say ""hi"""': 'say "hi"',
        '""""': '"',
        '""': None,
        " x\\ ": " x\\ ",
        '"x\\"': "x\\",
        '"a\r\nb\n"': "a\r\nb\n",
        "#\0 🛒": "#\0 🛒",
        '"' + long_text.replace('"', '""') + '"': long_text,
    }
    actual = parse_to_rows(
        spark, "customers", [f"1,{field},,,,," for field in names], "name", "reason"
    )
    assert actual == [(name, None) for name in names.values()]


def test_parser_accepts_boundary_values(spark):
    record = f'-9223372036854775808,,,"-{"9" * 16}.99",{"0" * 50}.5,{"0" * 30}7'
    actual = parse_to_rows(
        spark, "products", [record], "product_id", "price", "cost", "stock", "reason"
    )
    assert actual == [
        (-(2**63), Decimal("-9999999999999999.99"), Decimal("0.50"), 7, None)
    ]
    days = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    actual = parse_to_rows(
        spark, "orders", [f"1,,{day},," for day in days], "order_date"
    )
    assert actual == [(date.fromisoformat(day),) for day in days]


def test_parser_reports_first_matching_rejection_reason(spark):
    reasons = {
        '1,"open': ("quoting", None),
        '1,"2" ,,,': ("quoting", None),
        "1,2,,,\n": ("quoting", None),
        "1,2,,,\r": ("quoting", None),
        ",x": ("field_count", None),
        "1,2,,,,": ("field_count", None),
        '"",x,,,': ("missing_id", None),
        "1,2 ,2024-13-01,,": ("bad_value", "customer_id"),
        "1,2,2023-02-29,,": ("bad_value", "order_date"),
        "1,2,2024-1-1,,": ("bad_value", "order_date"),
        '"order_id",customer_id,order_date,status,shipping_country': (
            "bad_value",
            "order_id",
        ),
    }
    assert parse_to_rows(spark, "orders", reasons, "reason", "column_name") == list(
        reasons.values()
    )


def test_load_fails_on_row_count_mismatch(spark, awkward_shop, monkeypatch):
    original = Warehouse.materialize_table
    monkeypatch.setattr(
        Warehouse,
        "materialize_table",
        lambda self, table, name: original(self, table.limit(50), name),
    )
    with pytest.raises(RuntimeError, match="were accepted but 50 rows are stored"):
        load_csv_tables(spark, awkward_shop)


def test_load_reports_missing_source_or_destination(spark, small_shop, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere does not exist"):
        load_csv_tables(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="lacks .*customers.csv"):
        load_csv_tables(spark, str(tmp_path))
    with pytest.raises(ValueError, match="destination is missing"):
        load_csv_tables(spark, small_shop, "")


def test_export_replaces_previous_version_and_round_trips(
    spark, small_shop, awkward_shop, tmp_path
):
    export_dir = tmp_path / "csv"
    warehouse_dir = str(tmp_path / "warehouse")
    for shop in (small_shop, awkward_shop):
        export_csv_tables(spark, shop, str(export_dir))
    load_csv_tables(spark, str(export_dir), warehouse_dir)
    for table, schema in BASE_TABLES.items():
        original = read_shop(awkward_shop)[table]
        records = []
        for path in (export_dir / "csv_export" / "000002" / f"{table}.csv").glob(
            "*.csv"
        ):
            with path.open(newline="", encoding="utf-8") as file:
                header, *body = csv.reader(file, strict=True)
            assert header == schema.names
            records += body
        assert_same_rows(
            records,
            [
                ["" if value is None else str(value) for value in row]
                for row in original
            ],
        )
        normalized_rows = [
            [None if value == "" else value for value in row] for row in original
        ]
        assert_same_rows(
            rows(open_shop(spark, warehouse_dir).table(table)), normalized_rows
        )
    assert rows(sales_overview(spark, warehouse_dir)) == rows(
        sales_overview(spark, awkward_shop)
    )


def test_load_quarantines_malformed_file_records(spark, tmp_path):
    for table, schema in BASE_TABLES.items():
        body = (
            ["1,2,2024-05-06,completed,here", "2,two,,,", ",3,,,", "4,4"]
            if table == "orders"
            else []
        )
        (tmp_path / f"{table}.csv").write_bytes(
            "\r\n".join([",".join(schema.names), *body, ""]).encode()
        )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert ("orders", 4, 1, 3, 0) in rows(
        load_csv_tables(spark, str(tmp_path), warehouse.root.path)
    )
    assert rows(warehouse.read("raw.orders")) == [
        (1, 2, date(2024, 5, 6), "completed", "here")
    ]
    assert_same_rows(
        rows(warehouse.read(QUARANTINE_TABLE), "file_name", "raw_line"),
        [("orders.csv", "2,two,,,"), ("orders.csv", ",3,,,"), ("orders.csv", "4,4")],
    )


def test_read_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "customer_id,order_id,order_date,status,shipping_country\n1,2,,,\n"
    )
    with pytest.raises(ValueError, match="orders.csv does not begin with the header"):
        read_csv_table(
            spark, str(tmp_path / "orders.csv"), BASE_TABLES["orders"]
        ).collect()


@pytest.mark.parametrize("price", ['"1,5"', "1e2", "1.239", "+1"])
def test_read_rejects_invalid_decimal_format(spark, tmp_path, price):
    (tmp_path / "products.csv").write_text(
        f"{header_line(BASE_TABLES['products'])}\n1,x,y,{price},,\n"
    )
    with pytest.raises(
        Exception, match=r"Unreadable record in products.csv \(bad_value\)"
    ):
        read_csv_table(
            spark, str(tmp_path / "products.csv"), BASE_TABLES["products"]
        ).collect()


def test_load_from_files_matches_load_from_csv_lines_table(
    spark, medium_shop, tmp_path
):
    for _, dataset, file_name, raw_line in sorted(read_shop(medium_shop)["csv_lines"]):
        (tmp_path / f"{dataset}.csv").mkdir(exist_ok=True)
        with (tmp_path / f"{dataset}.csv" / file_name).open("ab") as file:
            file.write(f"{raw_line}\r\n".encode())
    from_files, from_table = (
        Warehouse(spark, str(tmp_path / name)) for name in ("from_files", "from_table")
    )
    counts = rows(load_csv_tables(spark, str(tmp_path), from_files.root.path))
    assert counts == rows(load_csv_tables(spark, medium_shop, from_table.root.path))
    for table in [QUARANTINE_TABLE, *(f"raw.{name}" for name in BASE_TABLES)]:
        assert_same_rows(
            rows(from_files.read(table).drop("line_id")),
            rows(from_table.read(table).drop("line_id")),
        )


def test_assembles_records_across_partitions_and_isolates_unclosed_quotes(
    spark, tmp_path
):
    templates = [
        "{},1,2024-01-02,plain,x",
        '{},1,,"open,x',
        "{},1,2024-01-02,after an open quote,x",
        '{},1,,"two\r\nlines","and ""three""\n\n5,1,,like a record,x\n"',
        '{},1,,"open',
        "{},1,,between,x",
        '{},1,,"\n",x',
        '{},1,,"\n",x',
        '{},one,,"broken\nanyway",x',
        '{},1,,x,"\n6,1,,x,"',
        '{},1,,x,"\n6,1,,x,"',
    ]
    records = [
        template.format(order_id) for order_id, template in enumerate(templates * 40)
    ]
    (tmp_path / "orders.csv").write_bytes(
        "\n".join(["\ufeff" + header_line(BASE_TABLES["orders"]), *records]).encode()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_text_lines(spark.read, str(tmp_path / "orders.csv"))
        assert lines.rdd.getNumPartitions() > 10
        with patch.object(csv_files, "materialize", with_normal_splits_afterwards):
            actual = assemble_records(lines, BASE_TABLES["orders"])
        assert rows(actual.orderBy("line_id"), "raw_line") == [
            (record,) for record in records
        ]


def with_normal_splits_afterwards(frame):
    materialized = materialize(frame)
    frame.sparkSession.conf.unset("spark.sql.files.maxPartitionBytes")
    return materialized


def test_extreme_values_are_exported_in_plain_notation(spark, tmp_path):
    shop = write_shop(
        tmp_path / "shop",
        products=[(1, "x", "y", Decimal("0.00"), Decimal("9999999999999999.99"), -1)],
        orders=[(1, None, date(1, 1, 1), None, None)],
    )
    export_csv_tables(spark, shop, str(tmp_path))
    files = (
        next(tmp_path.rglob(f"{table}.csv/*.csv")) for table in ("products", "orders")
    )
    exported_lines = [file.read_text().splitlines()[1] for file in files]
    assert exported_lines == ["1,x,y,0.00,9999999999999999.99,-1", "1,,0001-01-01,,"]
