import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import to_arrow_table, documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, rows
from tillwise.llm.tokenizing import read_tokenizer

FOOTER = generate_text("footer", 30)
QUESTION = generate_text("question", 20)
ONE_LINE = generate_text("one line", 300, line_words=300)
RECORDS = [
    (1, f"{generate_text(1)}\n{FOOTER}"),
    (2, f"{generate_text(2)}\n{FOOTER}"),
    (3, "far too short"),
    (4, f"{generate_text(1)}\n{FOOTER}"),
    (5, ONE_LINE),
    (6, ONE_LINE.replace(" ", "  ")),
    (7, f"{generate_text(7)}\n{QUESTION}"),
    (8, None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    n_chars = pa.array([len(text or "") for _, text in RECORDS], pa.int64())
    pq.write_table(
        to_arrow_table(RECORDS).append_column("n_chars", n_chars),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_stages_read_previous_output_and_rerun_skips_completed_stages(
    spark, folder, tmp_path, monkeypatch
):
    actual = rows(corpus_pipeline.run(spark, folder, tmp_path), "doc_id", "token_ids")
    stage_outputs = [
        pq.read_table(tmp_path / name / "000001").to_pydict()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    doc_ids_by_stage = [sorted(table["doc_id"]) for table in stage_outputs]
    assert doc_ids_by_stage == [
        [1, 2, 4, 5, 6, 7],
        [1, 2, 5, 6, 7],
        [1, 2, 5, 7],
        [1, 2, 5],
    ]
    assert all(
        table["n_chars"] == list(map(len, table["text"])) and len(table) == 3
        for table in stage_outputs
    )
    tokenizer = Tokenizer.from_str(read_tokenizer(spark, None))
    clean_records = [RECORDS[0], (2, generate_text(2)), RECORDS[4]]
    expected = [
        (
            doc_id,
            np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
            ).tobytes(),
        )
        for doc_id, text in clean_records
    ]
    assert_same_rows(actual, expected)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, folder, tmp_path).count() == 3


@pytest.mark.parametrize("words", [60, 4])
def test_shared_line_is_kept_only_in_first_document(spark, folder, words):
    shared_line = generate_text("shared", words, line_words=words)
    records = [
        (1, f"{generate_text(1)}\n{shared_line}"),
        (2, f"{generate_text(2)}\n{shared_line}\n{generate_text(3)}"),
    ]
    deduped_df = dict(corpus_pipeline.STAGES)["line_dedup"](
        spark, documents(spark, records), folder
    )
    assert_same_rows(
        rows(deduped_df, "doc_id", "text"),
        [records[0], (2, f"{generate_text(2)}\n{generate_text(3)}")],
    )


def test_reruns_only_stages_with_changed_inputs(spark, tmp_path, monkeypatch):
    stage_names = ["simhash_near_dedup", "benchmark_decontamination", "bpe_encoding"]
    executed = []
    stages = [
        (name, lambda _, docs, __, name=name: executed.append(name) or docs)
        for name in stage_names
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    def write_and_run(**tables):
        for table, records in tables.items():
            pq.write_table(to_arrow_table(records), tmp_path / f"{table}.parquet")
        executed.clear()
        return (
            corpus_pipeline.run(spark, tmp_path, tmp_path / "prepared").count(),
            executed,
        )

    assert write_and_run(documents=RECORDS[:1], benchmark=[]) == (1, stage_names)
    assert write_and_run(benchmark=[(1, QUESTION)]) == (1, stage_names[1:])
    assert write_and_run(documents=RECORDS[:2]) == (2, stage_names)


@pytest.mark.parametrize(
    "stage, kept", list(zip(dict(corpus_pipeline.STAGES).values(), [7, 13, 9, 13, 13]))
)
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage, kept):
    edge_case_df = documents(spark, edge_case_rows())
    result_df = stage(spark, edge_case_df, folder)
    assert len(rows(result_df)) == kept
    assert (
        result_df.columns == edge_case_df.columns or stage is corpus_pipeline.tokenize
    )
    assert rows(stage(spark, documents(spark, []), folder)) == []
