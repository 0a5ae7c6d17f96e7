"""Jobs that compute multiple reports from shared inputs and write them to the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.churn.scoring import PREDICTIONS_TABLE
from tillwise.functions.money import total
from tillwise.models.facts import materialize_order_totals
from tillwise.models.mart import MART_TABLE, mart_months, with_growth
from tillwise.operators.frames import union_all
from tillwise.reports import business, dashboard
from tillwise.rules import AS_OF, CHURN_DAYS, COMPLETED
from tillwise.session import run_concurrently
from tillwise.sources.shop import Source, open_shop
from tillwise.sources.warehouse import Warehouse

# Maps each business report to the column summed for its control total.
CONTROL_COLUMNS = {
    business.sales_overview: "total_revenue",
    business.sales_by_category: "revenue",
    business.monthly_sales_trend: "revenue",
    business.top_customers: "total_spent",
    business.product_profitability: "total_profit",
    business.customer_churn_status: "total_spent",
    business.repeat_vs_one_time: "customer_count",
    business.sales_by_country: "total_revenue",
    business.segment_performance: "total_revenue",
    business.quarterly_segment_sales: "revenue",
}


def publish_business_reports(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    status: str = COMPLETED,
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Write the ten business reports to the ``reports`` namespace and return their row counts and control totals.

    Line items are aggregated per order once and reused by the eight reports that only need order-level grain.
    """
    shop = materialize_order_totals(open_shop(spark, source))
    options = {
        business.customer_churn_status: {"as_of": as_of, "churn_days": churn_days}
    }
    report_tables = Warehouse(spark, destination).materialize_tables(
        {
            f"reports.{report.__name__}": report(
                spark, shop, status=status, **options.get(report, {})
            )
            for report in CONTROL_COLUMNS
        }
    )
    return union_all(
        df.agg(
            F.lit(report.__name__).alias("report"),
            F.count("*").alias("row_count"),
            total(column).alias("control_total"),
        )
        for df, (report, column) in zip(report_tables.values(), CONTROL_COLUMNS.items())
    )


def refresh_dashboard_datasets(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    rebuild_mart: bool = True,
) -> DataFrame:
    """Write the dashboard's revenue datasets by month, category, country and segment, and return their union.

    Monthly revenue is read from the materialized mart, which is rebuilt first. Pass ``rebuild_mart=False`` if
    the mart was just built.
    """
    shop = open_shop(spark, source)
    warehouse = Warehouse(spark, destination)
    charts = ("month", "category", "country", "segment")

    def write_dataset(chart: str, df: DataFrame) -> DataFrame:
        materialized_df = warehouse.materialize_table(
            df, f"dashboard.revenue_by_{chart}"
        )
        return materialized_df.withColumnRenamed(chart, "label").withColumn(
            "chart", F.lit(chart)
        )

    def write_order_datasets() -> list[DataFrame]:
        """Write the month, country and segment datasets from one line item scan; only category needs item grain."""
        shop_with_totals = materialize_order_totals(shop)

        def build_or_read_mart() -> DataFrame:
            if rebuild_mart:
                return warehouse.materialize_table(
                    with_growth(mart_months(shop_with_totals)), MART_TABLE
                )
            return warehouse.read(MART_TABLE)

        return run_concurrently(
            spark,
            lambda: write_dataset(
                "month", dashboard.revenue_trend(build_or_read_mart())
            ),
            lambda: write_dataset(
                "country", dashboard.country_revenue(spark, shop_with_totals)
            ),
            lambda: write_dataset(
                "segment", dashboard.segment_revenue(spark, shop_with_totals)
            ),
        )

    order_datasets, category_df = run_concurrently(
        spark,
        write_order_datasets,
        lambda: write_dataset(
            "category", dashboard.category_revenue_share(spark, shop)
        ),
    )
    combined_df = union_all([*order_datasets, category_df])
    sort_key = F.when(F.col("chart") != "month", F.col("revenue"))
    return combined_df.select(
        "chart", "label", "revenue", "orders", "customers", "revenue_share"
    ).orderBy(
        F.array_position(F.lit(list(charts)), F.col("chart")),
        sort_key.desc_nulls_first(),
        F.asc_nulls_last("label"),
    )


def refresh_risk_datasets(spark: SparkSession, destination: str) -> DataFrame:
    """Write the churn probability histogram and watchlist from the stored predictions, and return the watchlist."""
    warehouse = Warehouse(spark, destination)
    predictions = warehouse.read(PREDICTIONS_TABLE)
    _, watchlist = warehouse.materialize_tables(
        {
            "dashboard.churn_probability_histogram": dashboard.churn_probability_histogram(
                predictions
            ),
            "dashboard.high_risk_watchlist": dashboard.high_risk_watchlist(predictions),
        }
    ).values()
    return dashboard.top_churn_risks(watchlist)


def kpis_from_stored_tables(spark: SparkSession, source: str) -> DataFrame:
    """Compute the dashboard KPIs using only the mart and predictions stored under ``source``."""
    warehouse = Warehouse(spark, source)
    return dashboard.headline_kpis(
        warehouse.read(MART_TABLE), warehouse.read(PREDICTIONS_TABLE)
    )
