"""Alphabetical label encoding for string columns. The mapping is a DataFrame, so it can be saved and joined."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.frames import null_safe_join

UNSEEN_CODE = -1


def category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column, value, code``, indexing each column's distinct values from 0 in code point order, nulls last."""
    window = Window.partitionBy("column").orderBy(F.asc_nulls_last("value"))
    distinct_values = df.unpivot([], list(columns), "column", "value").distinct()
    return distinct_values.withColumn("code", F.row_number().over(window) - 1)


def encode_categories(
    df: DataFrame, codes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_encoded`` for each column. Values missing from ``codes`` get ``UNSEEN_CODE``."""
    for column in columns:
        encoded_col = f"{column}_encoded"
        column_codes = (
            codes.filter(F.col("column") == column)
            .select("value", "code")
            .toDF(column, encoded_col)
        )
        df = null_safe_join(df, column_codes, [column], "left").fillna(
            UNSEEN_CODE, [encoded_col]
        )
    return df
