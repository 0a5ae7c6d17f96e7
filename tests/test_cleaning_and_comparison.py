import pytest

from tests.support import assert_same_rows, rows, write_shop
from tillwise.plans.cleaning import build_clean_tables
from tillwise.plans.load_comparison import SUMMARY_TABLE, compare_loads
from tillwise.sources.warehouse import Warehouse


def test_cleaning_normalizes_labels_quarantines_invalid_rows_and_is_idempotent(
    spark, tmp_path
):
    shop = write_shop(
        tmp_path / "shop",
        customers=[
            (1, None, None, " norland"),
            (2, None, None, "Norland"),
            (3, None, None, " "),
        ],
        products=[(1, "lamp", "Home")],
        orders=[(1, None, None, " Completed"), (2, 9, None, "PENDING ")],
        order_items=[(1, 1, 1), (1, 1, 1), (2, 2, 1), (3, 7, 1), (4, 1, None)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "clean"))
    build_clean_tables(spark, shop, warehouse.root.path)
    assert_same_rows(
        rows(warehouse.read("raw.customers"), "country"),
        [("Norland",), ("Norland",), (None,)],
    )
    assert rows(warehouse.read("quarantine.orders"), "status", "reason") == [
        ("PENDING ", "unknown_customer")
    ]
    expected_reasons = {
        2: "quarantined_order",
        3: "unknown_order",
        4: "missing_product",
    }
    assert (
        dict(rows(warehouse.read("quarantine.order_items"), "item_id", "reason"))
        == expected_reasons
    )
    rerun_summary_df = build_clean_tables(spark, warehouse.root.path)
    assert (
        rows(rerun_summary_df, "repeated_rows", "quarantined_rows", "repaired_rows")
        == [(0, 0, 0)] * 4
    )
    with pytest.raises(ValueError, match="destination of their own"):
        build_clean_tables(spark, warehouse.root.path, warehouse.root.path)


def test_compare_loads_reports_row_level_changes_in_both_directions(spark, tmp_path):
    old = write_shop(
        tmp_path / "old",
        customers=[(1, "a", None), (2,), (3,)],
        order_items=[(1, 1), (1, 1)],
    )
    new = write_shop(
        tmp_path / "new", customers=[(1, "A", ""), (3,), (4,)], order_items=[(1, 1)]
    )
    changed_row = ("customers", 1, "changed", "name,email")
    diff = rows(compare_loads(spark, new, str(tmp_path), earlier=old))
    assert_same_rows(
        diff,
        [
            changed_row,
            ("customers", 2, "removed", None),
            ("customers", 4, "added", None),
        ],
    )
    reverse_diff = rows(compare_loads(spark, old, earlier=new))
    assert_same_rows(
        reverse_diff,
        [
            changed_row,
            ("customers", 2, "added", None),
            ("customers", 4, "removed", None),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert rows(
        warehouse.read("changes.customers").filter("row_id = 1"),
        "old.name",
        "new.email",
    ) == [("a", "")]
    expected_summary = [
        ("customers", 1, 1, 1, 1),
        ("orders", 0, 0, 0, 0),
        ("order_items", 0, 0, 0, 1),
    ]
    assert_same_rows(rows(warehouse.read(SUMMARY_TABLE)), expected_summary)
