from datetime import date

import pytest

from tests.support import rows
from tillwise.sources import synthetic
from tillwise.sources.schemas import BASE_TABLES


def value_proportions(series):
    return series.value_counts(normalize=True).to_dict()


def validate_records(table_name, df):
    assert df.schema.simpleString() == BASE_TABLES[table_name].simpleString()
    records = df.toPandas()
    assert records.iloc[:, 0].is_unique and not records.isna().any(axis=None)
    return records


def test_customers(spark):
    customers = validate_records(
        "customers", synthetic.generate_customers(spark, 20_000)
    )
    assert value_proportions(customers.country) == pytest.approx(
        synthetic.COUNTRIES, abs=0.01
    )
    assert value_proportions(customers.segment) == pytest.approx(
        synthetic.SEGMENTS, abs=0.01
    )
    assert (customers.age.min(), customers.age.max()) == (18, 64)
    assert (customers.signup_date.min(), customers.signup_date.max()) == (
        date(2023, 1, 1),
        date(2024, 12, 31),
    )


def test_products(spark):
    products = validate_records("products", synthetic.generate_products(spark, 420))
    for category, (count, min_price, max_price) in synthetic.CATEGORIES.items():
        prices = products.price[products.category == category]
        assert len(prices) == 10 * count and prices.between(min_price, max_price).all()
    assert (products.cost / products.price).astype(float).between(0.399, 0.701).all()


def test_orders(spark):
    orders = validate_records(
        "orders", synthetic.generate_orders(spark, customers=50, count=20_000)
    )
    assert value_proportions(orders.status) == pytest.approx(
        synthetic.STATUSES, abs=0.01
    )
    assert set(orders.customer_id) == set(range(1, 51))


@pytest.mark.parametrize("catalogue", [2, 4, 42])
def test_orders_contain_distinct_products_at_list_price(spark, catalogue):
    orders = synthetic.generate_orders(spark, 10, 2_000)
    products = synthetic.generate_products(spark, catalogue)
    lines = validate_records(
        "order_items", synthetic.generate_order_items(orders, products)
    ).merge(products.toPandas())
    assert (
        lines.order_id.nunique() == 2_000
        and not lines.duplicated(["order_id", "product_id"]).any()
    )
    assert set(lines.groupby("order_id").size()) == set(range(1, min(catalogue, 4) + 1))
    assert (
        set(lines.quantity) == {1, 2, 3}
        and (lines.subtotal == lines.quantity * lines.price).all()
    )


def test_output_depends_on_seed_but_not_partitioning(spark):
    orders = synthetic.generate_orders(spark, 10, 200)
    products = synthetic.generate_products(spark)
    baseline, repartitioned, reseeded = (
        sorted(rows(synthetic.generate_order_items(input_orders, products, seed)))
        for input_orders, seed in [(orders, 1), (orders.repartition(3), 1), (orders, 2)]
    )
    assert baseline == repartitioned != reseeded
