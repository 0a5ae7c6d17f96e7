"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "doc",
    "row",
    "words",
    "spans",
    "copy",
    "n_words",
    "failures",
    "fingerprint",
    "labels",
    "a.b",
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def generate_text(seed, n_words=80, line_words=10):
    """Generate lines of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def edge_case_rows():
    """Return rows with null, empty, blank and very long texts, null ids, a duplicate row, and an id with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, "x"),
        (9005, generate_text("long", 30_000)),
        (9006, "İSTANBUL ΟΔΟΣ Ǆ é  K 😀 \x00 \x1c end\r\n"),
        (9007, generate_text("repeated")),
        (9007, generate_text("repeated")),
        (9008, generate_text("one")),
        (9008, generate_text("other")),
        (None, generate_text("nameless")),
        (None, None),
        (-(2**63), generate_text("lowest")),
    ]


def to_arrow_table(records):
    ids, texts = zip(*records) if records else ((), ())
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def documents(spark, records):
    """Build a multi-partition DataFrame of ``doc_id, text`` records plus ``CLASHING_COLUMNS``, some of them null."""
    table = to_arrow_table(records)
    for i, name in enumerate(CLASHING_COLUMNS):
        table = table.append_column(
            name, pa.array([name if i % 2 else None] * len(records), pa.string())
        )
    return spark.createDataFrame(table).repartition(3)


def with_extra_columns(records):
    """Extend each record with the extra column values that ``documents`` adds."""
    extra_values = [name if i % 2 else None for i, name in enumerate(CLASHING_COLUMNS)]
    return [(*record, *extra_values) for record in records]


def read_stored_records(sf_dir, table_name="documents", id_column="doc_id"):
    table = pq.read_table(f"{sf_dir}/{table_name}.parquet")
    return list(zip(table[id_column].to_pylist(), table["text"].to_pylist()))
