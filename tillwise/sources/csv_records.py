"""Strict, typed parsing of raw RFC 4180 records, one complete record per row.

Spark's CSV reader accepts stray quotes and padded or rounded numbers, and does not report which field failed
to parse. This module validates each record independently with built-in string functions, so a malformed
record gets a rejection reason and does not affect other records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillwise.sources.schemas import AMOUNT, BASE_TABLES, DAY, INTEGER

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"

VALUE_FORMATS = {
    INTEGER: r"-?[0-9]+",
    AMOUNT: r"-?[0-9]+(?:\.[0-9]{1,2})?",
    DAY: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _split(record: Column) -> Column:
    """Split a record into fields, keeping their quotes. Return null if the quoting is invalid."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    return F.when(is_plain, F.split(record, ",")).when(
        record.rlike(RECORD_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_or_null(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it has the wrong format or is out of range."""
    if data_type not in VALUE_FORMATS:
        return text
    return F.when(
        text.rlike(rf"\A{VALUE_FORMATS[data_type]}\z"), text.try_cast(data_type)
    )


def _pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap the columns in a generator so predicate pushdown cannot duplicate their expressions."""
    return F.inline(F.array(F.struct(*columns)))


def header_line(schema: StructType) -> str:
    return ",".join(schema.names)


def parse_records(lines: DataFrame, dataset: str) -> DataFrame:
    """Apply ``parse_lines`` to the lines that belong to ``dataset``."""
    return parse_lines(lines.filter(F.col("dataset") == dataset), BASE_TABLES[dataset])


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``raw_line`` into typed columns, adding a rejection ``reason`` for invalid records.

    The reason is the first that applies of ``quoting``, ``field_count``, ``missing_id`` and ``bad_value``.
    For ``bad_value``, ``column_name`` is the leftmost invalid column. Empty fields become null and values are
    not trimmed. Empty lines and headers are dropped.
    """
    raw_values = {
        f"_{name}": _unquote(F.get("_fields", index))
        for index, name in enumerate(schema.names)
    }
    values = {
        field.name: _cast_or_null(F.col(f"_{field.name}"), field.dataType)
        for field in schema
    }
    invalid_column = F.coalesce(
        *(
            F.when(F.col(f"_{name}").isNotNull() & F.col(name).isNull(), name)
            for name in schema.names
        )
    )
    reason = (
        F.when(F.col("_fields").isNull(), "quoting")
        .when(F.size("_fields") != len(schema), "field_count")
        .when(F.col(f"_{schema.names[0]}").isNull(), "missing_id")
        .when(invalid_column.isNotNull(), "bad_value")
    )
    return (
        lines.filter(~F.col("raw_line").isin("", header_line(schema)))
        .withColumn("_fields", _split(F.col("raw_line")))
        .withColumns(raw_values)
        .withColumns(values)
        .select(
            *lines.columns,
            _pushdown_barrier(
                *values, reason.alias("reason"), invalid_column.alias("column_name")
            ),
        )
        .withColumn(
            "column_name", F.when(F.col("reason") == "bad_value", F.col("column_name"))
        )
    )
