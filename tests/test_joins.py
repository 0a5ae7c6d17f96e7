import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, max_partition_rows, rows
from tillwise.operators import joins
from tillwise.operators.joins import hot_keys, lookup_join
from tillwise.operators.salting import salted_join, with_group_aggregate


@pytest.fixture(scope="module")
def facts(spark):
    """Return skewed facts: a third of the rows are duplicates of one hot key, and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id"))
    return spark.range(6_000, numPartitions=8).select(key.alias("key"))


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(5_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )


def test_detects_hot_keys_from_sample(facts):
    assert set(hot_keys(facts, "key")) == {7, None}


def test_low_frequency_key_is_hot_above_row_threshold(spark, monkeypatch):
    keys = spark.range(1_000_000).select(
        F.when(F.col("id") < 800, 0).otherwise(F.col("id")).alias("key")
    )
    assert hot_keys(keys, "key") == []
    monkeypatch.setattr(joins, "MAX_COLD_ROWS", 500)
    assert hot_keys(keys, "key") == [0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(facts, lookup, many_partitions, how):
    assert_same_rows(
        rows(lookup_join(facts, lookup, "key", how)),
        rows(facts.join(lookup, "key", how)),
    )


def test_lookup_join_matches_plain_join_above_broadcast_limit(
    facts, lookup, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        rows(lookup_join(facts, lookup, "key")), rows(facts.join(lookup, "key"))
    )


def test_lookup_join_distributes_hot_key_across_partitions(
    facts, lookup, many_partitions
):
    assert max_partition_rows(facts.join(lookup, "key")) > 2_000
    assert max_partition_rows(lookup_join(facts, lookup, "key")) < 500


def test_small_lookup_skips_hot_key_detection(facts, lookup, monkeypatch):
    monkeypatch.delattr(joins, "hot_keys")
    assert lookup_join(facts, lookup, "key").columns == ["key", "value"]


@pytest.fixture(scope="module")
def numbered_facts(spark):
    """Return skewed facts with unique IDs, where half of the rows share one hot key."""
    return spark.range(6_000).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("key"), "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_plain_join_and_reduce_skew(
    numbered_facts, lookup, many_partitions, monkeypatch, how
):
    single_pass_join = lookup_join(numbered_facts, lookup, "key", how, spread_by="id")
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 0)
    fallback_join = lookup_join(numbered_facts, lookup, "key", how)
    for joined in (
        single_pass_join,
        fallback_join,
        salted_join(numbered_facts, lookup, "key", ["id"], how),
    ):
        assert_same_rows(rows(joined), rows(numbered_facts.join(lookup, "key", how)))
        assert max_partition_rows(joined) < 2_000


def test_salted_group_aggregate_matches_window_aggregate(
    numbered_facts, many_partitions
):
    actual = with_group_aggregate(numbered_facts, "key", ["id"], "last", F.max, "id")
    assert_same_rows(
        rows(actual),
        rows(
            numbered_facts.withColumn(
                "last", F.max("id").over(Window.partitionBy("key"))
            )
        ),
    )
    assert max_partition_rows(actual) < 2_000
