"""Read and write UTF-8 CSV files with a header and RFC 4180 quoting.

Files are read as plain text so they can be split across tasks. Only a line with an odd number of quotes can
open or close a multiline value, so only those lines are shuffled to detect multiline records.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillwise.operators.frames import repartition_for_compute
from tillwise.operators.ordered import with_previous_value, with_running_sums
from tillwise.sources.csv_records import (
    FIELD_PATTERN,
    RECORD_PATTERN,
    header_line,
    parse_lines,
)
from tillwise.sources.scratch import materialize

# Quotes are escaped by doubling, so backslashes are literal. Leading and trailing whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

RECORDS_PER_FILE = 2_000_000
LINES_PER_CHUNK = 10_000

INSIDE_QUOTES = r'\A(?:[^"]++|"")*+\z'
# Matches a line that starts and ends inside a quoted value, not necessarily the same one.
BETWEEN_QUOTED_ENDS = rf'\A(?:[^"]++|""|",(?:(?:{FIELD_PATTERN}),)*+")*+\z'


def write_csv_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder with a per-file record limit, and read it back with Spark's CSV reader.

    Nulls and empty strings are both written as empty fields. Records end in LF because with CRLF, Spark would
    also rewrite the line feeds inside values.
    """
    df.write.options(
        **DIALECT, emptyValue="", lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)
    reader = df.sparkSession.read.options(
        **DIALECT, multiLine=True, enforceSchema=False
    )
    return reader.csv(path, df.schema, mode="FAILFAST")


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a file or folder as text lines, each with its file path, file name and input split offset."""
    return reader.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.col("value").alias("text"),
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _concat_lines(condition: Column) -> Column:
    """Return an aggregate that concatenates the lines matching ``condition`` in ``line_id`` order."""
    sorted_lines = F.sort_array(
        F.collect_list(F.when(condition, F.struct("line_id", "text")))
    )
    return _strip_carriage_return(F.array_join(sorted_lines["text"], "\n"))


def _assign_line_ids(lines: DataFrame) -> DataFrame:
    """Return ``line_id, file_path, file_name, text, is_first``, with consecutive ids across files in path order.

    Each task numbers its own lines, and a broadcast table with one row per input split supplies the offsets.
    """
    split_keys = ["file_path", "file_block_start"]
    indexed = materialize(lines.withColumn("place", F.monotonically_increasing_id()))
    splits = indexed.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.min("place").alias("first_place")
    )
    lines_before = F.sum("lines").over(Window.orderBy(*split_keys)) - F.col("lines")
    offsets = materialize(
        splits.select(*split_keys, "first_place", lines_before.alias("lines_before"))
    )
    return indexed.join(F.broadcast(offsets), split_keys).select(
        (F.col("lines_before") + F.col("place") - F.col("first_place") + 1).alias(
            "line_id"
        ),
        "file_path",
        "file_name",
        "text",
        (
            (F.col("file_block_start") == 0) & (F.col("place") == F.col("first_place"))
        ).alias("is_first"),
    )


def _explode_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``line_id`` from ``first`` to ``last``, inclusive."""
    chunks = spans.withColumn(
        "stretch", F.explode(F.sequence("first", "last", F.lit(LINES_PER_CHUNK)))
    )
    line_ids = F.sequence(
        "stretch", F.least("last", F.col("stretch") + (LINES_PER_CHUNK - 1))
    )
    return (
        repartition_for_compute(chunks, "stretch")
        .withColumn("line_id", F.explode(line_ids))
        .drop("stretch")
    )


def _candidate_multiline_spans(
    lines: DataFrame, odd_quote_lines: DataFrame, schema: StructType
) -> DataFrame:
    """Return ``first, last, well_formed`` for consecutive odd-quote lines that may delimit a multiline record.

    A candidate must have valid quoting. If it is otherwise malformed, it must not contain a valid record.
    """
    pairs = with_previous_value(
        odd_quote_lines,
        ["file_path"],
        ["line_id"],
        F.struct("line_id", "text"),
        "opening",
    )
    is_valid_pair = _strip_carriage_return(
        F.concat("opening.text", F.lit("\n"), "text")
    ).rlike(RECORD_PATTERN)
    spans = (
        pairs.filter(is_valid_pair)
        .select("opening.line_id", "line_id")
        .toDF("first", "last")
    )
    members = materialize(
        _explode_spans(spans).join(lines.select("line_id", "text"), "line_id")
    )

    text = F.col("text")
    is_inner = (F.col("first") < F.col("line_id")) & (F.col("line_id") < F.col("last"))
    quoting_ok = ~is_inner | text.rlike(BETWEEN_QUOTED_ENDS)
    # Lines entirely inside one quoted value do not affect the record's structure, so they are not collected.
    condensed = members.groupBy("first", "last").agg(
        F.bool_and(quoting_ok).alias("fits"),
        _concat_lines(quoting_ok & ~text.rlike(INSIDE_QUOTES)).alias("raw_line"),
    )
    parsed = parse_lines(condensed.filter("fits"), schema).select(
        "first", "last", F.isnull("reason")
    )
    inner = parse_lines(
        members.filter(is_inner).select(
            "first", _strip_carriage_return(text).alias("raw_line")
        ),
        schema,
    )
    exclusions = (
        inner.filter(F.isnull("reason"))
        .select("first", F.lit(False).alias("well_formed"))
        .distinct()
    )
    return materialize(
        parsed.toDF("first", "last", "well_formed").join(
            exclusions, exclusions.columns, "left_anti"
        )
    )


def _without_overlaps(spans: DataFrame) -> DataFrame:
    """Resolve spans that share a boundary line, preferring well-formed spans and then earlier ones."""
    if spans.join(
        spans.select(F.col("last").alias("first")), "first", "left_semi"
    ).isEmpty():
        return spans
    valid = spans.filter("well_formed")
    malformed = spans.filter(~F.col("well_formed"))
    for boundary, opposite in (("first", "last"), ("last", "first")):
        malformed = malformed.join(
            valid.select(F.col(opposite).alias(boundary)), boundary, "left_anti"
        )
    chained = with_previous_value(
        valid.unionByName(malformed), [], ["first"], F.col("last"), "previous_last"
    )
    indexed = with_running_sums(
        chained.withColumn("spans", F.lit(1)), [], ["first"], ["spans"]
    )
    new_chain_start = F.when(
        ~F.col("first").eqNullSafe(F.col("previous_last")), F.col("spans_before")
    )
    with_chain_start = with_previous_value(
        indexed, [], ["first"], new_chain_start, "chain_start"
    )
    chain_position = F.col("spans_before") - F.coalesce(new_chain_start, "chain_start")
    return with_chain_start.filter(chain_position % 2 == 0).select(*spans.columns)


def assemble_records(
    lines: DataFrame, schema: StructType, require_header: bool = True
) -> DataFrame:
    """Assemble unmodified ``read_text_lines`` output into one ``line_id, file_name, raw_line`` row per record.

    ``line_id`` identifies the record's first line. An unclosed quote invalidates only its own line.
    """
    lines = _assign_line_ids(lines)
    text = _strip_carriage_return(F.col("text"))
    is_header_mismatch = F.col("is_first") & (
        F.replace(text, F.lit('"')) != header_line(schema)
    )
    if require_header and (bad_header := lines.filter(is_header_mismatch).first()):
        raise ValueError(
            f"{bad_header.file_name} does not begin with the header {header_line(schema)}."
        )
    lines = lines.filter(~F.col("is_first") | is_header_mismatch)
    raw_lines = lines.select("line_id", "file_name", text.alias("raw_line"))
    odd_quote_lines = lines.filter(
        F.col("text").contains('"') & (F.regexp_count("text", F.lit('"')) % 2 == 1)
    )
    if odd_quote_lines.isEmpty():
        return raw_lines
    members = materialize(
        _explode_spans(
            _without_overlaps(
                _candidate_multiline_spans(lines, odd_quote_lines, schema)
            )
        ).select("first", "line_id")
    )
    multiline_records = (
        lines.join(members, "line_id")
        .groupBy("first", "file_name")
        .agg(_concat_lines(F.lit(True)))
    )
    return raw_lines.join(members, "line_id", "left_anti").union(multiline_records)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder as a typed table, failing on a header mismatch or a malformed record."""
    parsed = parse_lines(
        assemble_records(read_text_lines(spark.read, path), schema), schema
    )
    failure = F.raise_error(
        F.format_string(
            "Unreadable record in %s (%s): %s", "file_name", "reason", "raw_line"
        )
    )
    return parsed.filter(F.when(F.isnull("reason"), True).otherwise(failure)).select(
        *schema.names
    )
