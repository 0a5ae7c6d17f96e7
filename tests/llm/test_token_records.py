import struct
import zlib
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_records,
)
from tests.support import Stopped, assert_same_rows, rows
from tillwise.llm import token_records
from tillwise.llm.checksums import Crc32c
from tillwise.llm.queries import token_record_round_trip
from tillwise.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from tillwise.llm.tokenizing import read_tokenizer

CRC32C = Crc32c()


def bitwise_crc32c(data):
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def masked(data):
    checksum = bitwise_crc32c(data)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


def encode_with_eos(tokenizer, text, end_id=2):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def test_crc32c_matches_published_check_value():
    assert CRC32C.plain([b"123456789", b""]).tolist() == [0xE3069283, 0]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.binary(max_size=70), st.integers(1, 30)), min_size=1, max_size=4
    )
)
def test_checksums_match_bitwise_reference(repeats):
    messages = [chunk * count for chunk, count in repeats]
    assert CRC32C.masked(messages) == list(map(masked, messages))


def test_corpus_round_trips(spark, small_corpus):
    tokenizer = Tokenizer.from_str(read_tokenizer(spark, None))
    sequences = {
        doc_id: encode_with_eos(tokenizer, text)
        for doc_id, text in sorted(read_stored_records(small_corpus))
    }
    offsets = accumulate(map(len, sequences.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for (doc_id, ids), offset in zip(sequences.items(), offsets)
    ]
    assert rows(token_record_round_trip(spark, small_corpus)) == expected


def test_writes_edge_cases_in_doc_id_order_with_wide_token_ids(spark, tokenizer_file):
    folder = write_token_records(
        documents(spark, edge_case_rows()), None, tokenizer_file, end_id=70_000
    )
    doc_ids, offsets, sequences = zip(*rows(read_token_records(spark, folder)))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert_same_rows(
        list(zip(doc_ids, sequences)),
        [(i, encode_with_eos(tokenizer, text, 70_000)) for i, text in edge_case_rows()],
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(offsets) == list(accumulate(map(len, sequences[:-1]), initial=0))


def test_record_framing_index_shuffle_and_integrity_checks(spark, tmp_path):
    folder = tmp_path / "with space"
    write_token_records(
        documents(spark, [(doc_id, generate_text(doc_id, 9)) for doc_id in range(30)]),
        folder,
    )
    expected_index = []
    for file in sorted(folder.glob("tokens-*.rec")):
        data, offset = file.read_bytes(), 0
        while offset < len(data):
            (length,) = struct.unpack_from("<Q", data, offset)
            record = data[offset : offset + length + 16]
            assert record[8:12] == masked(record[:8]) and record[-4:] == masked(
                record[12:-4]
            )
            expected_index.append(
                (
                    struct.unpack_from("<q", record, 12)[0],
                    file.name,
                    offset,
                    len(record),
                )
            )
            offset += len(record)
    assert expected_index == sorted(
        rows(read_index(spark, folder), "doc_id", "file", "offset", "length")
    )

    in_order = rows(read_token_records(spark, folder))
    shuffled = rows(read_token_records(spark, folder, 7))
    assert (
        in_order
        == sorted(shuffled)
        != shuffled
        == rows(read_token_records(spark, folder, 7))
    )
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, []), folder)

    # Flip one bit in the last file to simulate corruption.
    file.write_bytes(data[:30] + bytes([data[30] ^ 1]) + data[31:])
    with pytest.raises(Exception, match=f"{file.name} is damaged"):
        read_token_records(spark, folder).collect()


def test_interrupted_index_write_leaves_no_readable_dataset(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def fail_during_index_write(writer, path):
        if not path.endswith(token_records.INDEX_FOLDER):
            return original_write(writer, path)
        original_write(writer._df.limit(1).write, path)
        raise Stopped

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_during_index_write)
    with pytest.raises(Stopped):
        write_token_records(
            documents(spark, [(1, "one"), (2, "two")]), tmp_path / "records", files=1
        )
    with pytest.raises(FileNotFoundError, match="no complete token records"):
        read_token_records(spark, tmp_path / "records")


def test_failed_task_attempt_does_not_corrupt_output(tmp_path, monkeypatch):
    def generate_blocks(should_fail):
        yield pa.array([1]), [bytes(8)]
        if should_fail:
            raise Stopped
        yield pa.array([2]), [bytes(4)]

    def run_attempt(attempt_id, should_fail):
        monkeypatch.setattr(
            TaskContext,
            "get",
            lambda: Mock(partitionId=lambda: 0, taskAttemptId=lambda: attempt_id),
        )
        return pa.Table.from_batches(
            token_records._write_file(
                generate_blocks(should_fail), f"file:{tmp_path}", 2
            )
        )

    with pytest.raises(Stopped):
        run_attempt(1, should_fail=True)
    assert not list(tmp_path.glob("tokens-*"))
    indexed_bytes = sum(run_attempt(2, should_fail=False)["length"].to_pylist())
    with pytest.raises(Stopped):
        run_attempt(3, should_fail=True)
    assert [file.stat().st_size for file in tmp_path.glob("tokens-*")] == [
        indexed_bytes
    ]


def test_empty_input_writes_empty_dataset(spark):
    assert (
        rows(read_token_records(spark, write_token_records(documents(spark, [])))) == []
    )
