"""Column helpers for MLlib inputs and outputs."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_label(col_name: str) -> Column:
    """Alias a 0/1 column as ``label``, with two-class metadata so that MLlib can skip scanning for classes."""
    return (
        F.col(col_name)
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )


def positive_probability() -> Column:
    """Extract the probability of class 1 from a classifier's output."""
    return vector_to_array(F.col("probability"))[1]
