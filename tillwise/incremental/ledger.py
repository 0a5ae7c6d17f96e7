"""Order and customer totals maintained incrementally from deltas, without rescanning order items.

Each batch retracts the previous contributions of its lines and orders and adds the new ones. Lookups read only
the affected key ranges. Even a bulk order takes just one row, and a marketplace account one row per period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import to_money, total
from tillwise.incremental.orders import with_null_change_metadata
from tillwise.models.current import CHANGE_ORDER
from tillwise.models.facts import order_totals
from tillwise.operators.frames import sum_by_keys, union_all
from tillwise.operators.groups import latest_per_key
from tillwise.sources.batch_store import BatchStore, Table
from tillwise.sources.key_ranges import RangedTable
from tillwise.sources.scratch import materialize

_AMOUNTS_SCHEMA = "priced_lines bigint, revenue decimal(18,2)"
ORDER_AMOUNTS = ("item_count", "priced_lines", "revenue")
PERIOD_AMOUNTS = ("orders", "priced_lines", "revenue")

LINES = Table(
    "lines",
    "item_id bigint, order_id bigint, subtotal decimal(18,2)",
    keys=("item_id",),
)
ORDER_TOTALS = Table(
    "order_totals",
    "order_id bigint, customer_id bigint, order_date date, status string, changed_at timestamp_ntz, "
    f"update_id bigint, item_count bigint, {_AMOUNTS_SCHEMA}",
    keys=("order_id",),
)
CUSTOMER_PERIODS = Table(
    "customer_periods",
    f"customer_id bigint, period date, orders bigint, {_AMOUNTS_SCHEMA}",
    keys=("customer_id",),
)


def negate_amounts(df: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    return df.withColumns({name: -F.col(name) for name in amount_cols})


def net_revenue() -> Column:
    """Sum ``revenue``, returning null if no lines with a subtotal remain after retractions."""
    return to_money(F.when(F.sum("priced_lines") > 0, total("revenue")))


class OrderLedger:
    """Maintains totals for every order, and per customer and ``period`` for orders matching ``order_filter``.

    Lines that arrive before their order are aggregated into a placeholder row with a null status.
    """

    def __init__(self, store: BatchStore, order_filter: Column, period: Column):
        self._counts, self._period = order_filter, period
        self._lines = RangedTable(store, LINES, "item_id")
        self._orders = RangedTable(store, ORDER_TOTALS, "order_id")
        self._periods = RangedTable(store, CUSTOMER_PERIODS, "customer_id")

    def _contributions(self, orders: DataFrame) -> DataFrame:
        eligible_orders = orders.filter(self._counts).withColumns(
            {"period": self._period, "orders": F.lit(1)}
        )
        return eligible_orders.select("customer_id", "period", *PERIOD_AMOUNTS)

    def load_lines(self, items: DataFrame) -> DataFrame:
        """Store the order items so that ``apply_lines`` can look up the rows that corrections replace."""
        return self._lines.replace(items)

    def load(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        """Run the initial load from orders and order items, and return the period totals for all customers."""
        totals = materialize(
            with_null_change_metadata(orders).join(
                order_totals(items), "order_id", "full"
            )
        )
        contributions = self._contributions(self._orders.replace(totals))
        return self._periods.replace(
            materialize(sum_by_keys(["customer_id", "period"], contributions))
        )

    def apply_lines(self, lines: DataFrame) -> DataFrame:
        """Upsert already deduplicated lines and return per-order deltas, including for orders that lost a line."""
        replaced = self._lines.matching(lines)
        upserted = self._lines.write(lines)
        return materialize(
            sum_by_keys(
                ["order_id"],
                order_totals(upserted),
                negate_amounts(order_totals(replaced), ORDER_AMOUNTS),
            )
        )

    def apply(
        self, updates: DataFrame, *line_deltas: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Merge order updates and the deltas from ``apply_lines``.

        Returns the current and previous customer ids of the affected orders (including null), followed by
        those customers' period totals before and after the merge.
        """
        affected_order_ids = union_all(
            df.select("order_id") for df in (updates, *line_deltas)
        )
        old_orders = materialize(self._orders.matching(affected_order_ids))
        versions = union_all([old_orders, updates]).select(
            "order_id", "customer_id", "order_date", "status", *CHANGE_ORDER
        )
        amounts = sum_by_keys(
            ["order_id"], old_orders.select("order_id", *ORDER_AMOUNTS), *line_deltas
        )
        latest_versions = latest_per_key(versions, ["order_id"], CHANGE_ORDER)
        new_orders = self._orders.write(
            latest_versions.join(amounts, "order_id", "full")
        )

        customer_ids = materialize(versions.select("customer_id").distinct())
        id_matches = F.col("customer_id").eqNullSafe(F.col("owner"))
        old_totals = materialize(
            self._periods.sifted(customer_ids).join(
                customer_ids.toDF("owner"), id_matches, "left_semi"
            )
        )
        deltas = (
            self._contributions(new_orders),
            negate_amounts(self._contributions(old_orders), PERIOD_AMOUNTS),
        )
        new_totals = sum_by_keys(["customer_id", "period"], old_totals, *deltas).filter(
            F.col("orders") > 0
        )
        return (
            customer_ids,
            old_totals,
            self._periods.write(new_totals, remove=customer_ids),
        )


def aggregate_customer_totals(daily_totals: DataFrame) -> DataFrame:
    """Roll up a ledger's daily period totals into ``customer_totals``."""
    return daily_totals.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"),
        net_revenue().alias("total_spent"),
        F.sum("priced_lines").alias("priced_lines"),
        F.min("period").alias("first_order_date"),
        F.max("period").alias("last_order_date"),
    )
