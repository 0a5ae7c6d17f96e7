"""Check that training partitions stay bounded, since each task rescans its cached rows at every tree level."""

import pytest

from tests.support import max_partition_rows
from tillwise.operators.splits import repartition_for_training


@pytest.mark.parametrize("buyers", [2_000_000, 12_000_000])
def test_training_partition_size_does_not_grow_with_buyer_count(spark, buyers):
    assert max_partition_rows(
        repartition_for_training(spark.range(buyers), ["id"], buyers)
    ) == pytest.approx(250_000, rel=0.02)
