import random

import pytest

from tests.support import Stopped, assert_same_rows, rows
from tillwise.operators.frames import literal_table
from tillwise.plans.housekeeping import superseded_folders
from tillwise.sources import batch_store
from tillwise.sources.batch_store import BatchStore, Table
from tillwise.sources.folders import Folder
from tillwise.sources.scratch import materialize, short_lived_scratch
from tillwise.sources.warehouse import Warehouse

COUNTS = Table("counts", "name string, amount int", keys=("name",))


def counts(spark, values):
    return literal_table(spark, values.items(), COUNTS.schema)


def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_store, "PARTS_PER_MERGE", 2)
    rng, names, expected = random.Random(0), [None, *"abcde"], {}
    for _ in range(12):
        deletes = dict.fromkeys(rng.sample(names, 2))
        upserts = {name: rng.randrange(9) for name in rng.sample(names, 2)}
        store = BatchStore(Folder(spark, tmp_path))
        with store.batch():
            store.write(COUNTS, counts(spark, upserts), remove=counts(spark, deletes))
        expected = {
            name: amount for name, amount in expected.items() if name not in deletes
        } | upserts
        assert_same_rows(rows(store.read(COUNTS)), expected.items())
    assert (
        len({file.rpartition("/")[0] for file in store.read(COUNTS).inputFiles()}) == 4
    )


def test_uncommitted_batch_is_isolated_and_rolled_back(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    store = BatchStore(folder)
    with store.batch(step=1):
        store.replace(COUNTS, counts(spark, {"a": 1}))
    with pytest.raises(Stopped), store.batch(step=2):
        store.write(COUNTS, counts(spark, {"a": 2}))
        assert rows(store.read(COUNTS)) == [("a", 2)]
        assert rows(BatchStore(folder).read(COUNTS)) == [("a", 1)]
        raise Stopped
    for reader in (store, BatchStore(folder)):
        assert (reader.progress, rows(reader.read(COUNTS))) == ({"step": 1}, [("a", 1)])


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer, second_writer = (
        BatchStore(Folder(spark, tmp_path)) for _ in range(2)
    )
    with first_writer.batch():
        first_writer.replace(COUNTS, counts(spark, {"a": 1}))
    with pytest.raises(FileExistsError), second_writer.batch():
        second_writer.replace(COUNTS, counts(spark, {"a": 2}))
    assert rows(second_writer.read(COUNTS)) == [("a", 1)]


def test_failed_rebuild_keeps_previous_version_current(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.materialize_table(spark.range(2), "reports.numbers")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.materialize_table(
            spark.range(5).selectExpr("1 div id AS id"), "reports.numbers"
        )
    assert warehouse.read("reports.numbers").count() == 2
    assert spark.table(warehouse.catalog_name("reports.numbers")).count() == 2


def test_managed_table_with_same_name_is_not_dropped(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_namespace("reports")
    spark.range(7).write.saveAsTable(warehouse.catalog_name("reports.numbers"))
    with pytest.raises(ValueError, match="is taken"):
        warehouse.materialize_table(spark.range(2), "reports.numbers")
    assert spark.table(warehouse.catalog_name("reports.numbers")).count() == 7


def test_only_replaced_folders_are_listed_as_superseded(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    store = BatchStore(Folder(spark, tmp_path / "live"))
    for write_fn in (store.replace, store.replace, store.write):
        warehouse.materialize_table(spark.range(2), "reports.numbers")
        with store.batch():
            write_fn(COUNTS, counts(spark, {"a": 1}))
    with store.batch():
        store.write(COUNTS, counts(spark, {"in progress": 1}))
        superseded_paths = [
            path.removeprefix(f"{tmp_path}/")
            for (path,) in rows(superseded_folders(spark, str(tmp_path)))
        ]
    expected = [
        "live/counts/000000000001",
        "reports/numbers/000001",
        "reports/numbers/000002",
    ]
    assert [path.partition("-")[0] for path in superseded_paths] == expected


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert scoped_files and not any(
        Folder(spark, file).exists() for file in scoped_files
    )
    assert outer_df.count() == 3


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
