"""Python worker memory must be bounded in bytes and released when the task finishes."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillwise.llm import batches, bpe
from tillwise.llm.quality import drop_low_quality


@pytest.mark.parametrize("operator", [drop_low_quality, bpe.round_trip])
def test_arrow_batch_bytes_are_bounded_for_long_texts(spark, operator):
    texts_df = (
        spark.newSession()
        .range(400, numPartitions=1)
        .select(F.repeat(F.lit("word "), 20_000).alias("text"))
    )
    operator(texts_df)
    sizes_df = texts_df.mapInArrow(
        lambda iterator: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in iterator
        ),
        "size long",
    )
    sizes = [size for (size,) in rows(sizes_df)]
    assert sum(sizes) >= 40_000_000 and max(sizes) < 13 * 2**20


def test_task_releases_memory_after_last_block(spark, monkeypatch):
    events = []
    monkeypatch.setattr(batches, "release_memory", lambda: events.append("released"))
    recording_udf = batches.blockwise_udf(
        lambda values: events.append(len(values)) or values, "string"
    )
    list(recording_udf.func(iter([pa.array(["a", "b"]), pa.array(["c"])])))
    assert events == [2, 1, "released"]
