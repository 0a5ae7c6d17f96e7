"""Slowly changing dimension (SCD Type 2) history of each customer's country and segment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.incremental.feeds import BATCHES, apply_feeds
from tillwise.incremental.orders import with_null_change_metadata
from tillwise.operators.groups import latest_per_key
from tillwise.operators.ordered import with_previous_value, with_running_sums
from tillwise.sources.batch_store import BatchStore, Table
from tillwise.sources.key_ranges import RangedTable
from tillwise.sources.scratch import materialize, output_folder
from tillwise.sources.shop import Source, open_shop

TRACKED_COLUMNS = ("country", "segment")

# No-op updates are stored too: a late-arriving earlier update can turn one into a real change.
STATES = Table(
    "states",
    "customer_id bigint, changed_at timestamp_ntz, update_id bigint, country string, segment string",
)
HISTORY = Table(
    "history",
    "customer_id bigint, version int, country string, segment string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    keys=("customer_id", "version"),
)


def build_profile_versions(states: DataFrame) -> DataFrame:
    """Build a numbered version for each change to the tracked columns, valid until the next version starts."""
    profile = F.struct(*TRACKED_COLUMNS)
    deduplicated = latest_per_key(states, ["customer_id", "changed_at"], ["update_id"])
    changes = (
        with_previous_value(
            deduplicated, ["customer_id"], ["changed_at"], profile, "before"
        )
        .filter(~profile.eqNullSafe(F.col("before")))
        .select(
            "customer_id",
            *TRACKED_COLUMNS,
            F.col("changed_at").alias("valid_from"),
            F.lit(1).alias("versions")
        )
    )
    numbered = with_running_sums(changes, ["customer_id"], ["valid_from"], ["versions"])
    end_times = numbered.select("customer_id", "versions_before", "valid_from").toDF(
        "customer_id", "version", "valid_to"
    )
    versions = numbered.select(
        "customer_id",
        (F.col("versions_before") + 1).alias("version"),
        *TRACKED_COLUMNS,
        "valid_from"
    )
    return versions.join(end_times, ["customer_id", "version"], "left")


def _tables(store: BatchStore) -> tuple[RangedTable, RangedTable]:
    return RangedTable(store, STATES, "customer_id"), RangedTable(
        store, HISTORY, "customer_id"
    )


def merge_profile_updates(store: BatchStore, updates: DataFrame) -> None:
    """Rebuild the history of the customers in this batch so that late-arriving updates are sequenced correctly."""
    states, history = _tables(store)
    affected_ids = materialize(states.write(updates).select("customer_id").distinct())
    history.write(
        build_profile_versions(states.matching(affected_ids)),
        remove=history.matching(affected_ids),
    )


def customer_profile_history(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    batches: int = BATCHES
) -> DataFrame:
    """Merge the customer change feed into the SCD Type 2 country and segment history, and return the table.

    ``valid_from`` is null for the initial snapshot; ``valid_to`` is exclusive and null for the current version.
    """
    shop = open_shop(spark, source)
    store = BatchStore(output_folder(spark, destination) / "profile_history")
    states, history = _tables(store)
    if not store.version:
        with store.batch():
            snapshot = states.replace(with_null_change_metadata(shop.customers))
            first_version = {
                "version": F.lit(1),
                "valid_from": F.lit(None),
                "valid_to": F.lit(None),
            }
            history.replace(snapshot.withColumns(first_version))
    apply_feeds(
        store,
        shop,
        ["customer_updates"],
        batches,
        partial(merge_profile_updates, store),
    )
    return history.read().withColumn("is_current", F.col("valid_to").isNull())
