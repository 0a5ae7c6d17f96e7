"""Read and write token ids as length-delimited binary records, with a separate offset index for random access.

A dataset is a folder of ``tokens-NNNNN.rec`` files, sorted by ascending ``doc_id`` across and within files. Records
use TFRecord framing, with all fields little-endian::

    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload
    payload: int64 doc_id | uint8 has-id flag | uint8 bytes per token id (2 or 4) | token ids

The Parquet table ``index`` has one row per record: ``doc_id, file, offset, length, start, n_tokens``, where ``start``
is the token count of all preceding records. The ``_COMPLETE`` marker is written last and is required for reading.
"""

import re
import struct
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    BLOCK_BYTES,
    lengths_to_offsets,
    cache_per_worker,
    run_bounds,
    slices_by_size,
    rebatch_by_text_size,
)
from tillwise.llm.checksums import Crc32c
from tillwise.llm.corpus import text_or_empty
from tillwise.llm.tokenizing import (
    ID_TYPE,
    CachingEncoder,
    unpack_ids,
    load_tokenizer,
    pack_ids,
    read_tokenizer,
)
from tillwise.session import shuffle_partitions
from tillwise.sources.folders import COMPLETION_MARKER, Folder
from tillwise.sources.scratch import materialize, output_folder, short_lived_scratch

INDEX_FOLDER = "index"
PAYLOAD_HEADER = "<q?B"


def frame_records(payloads: Sequence[bytes], crc: Crc32c) -> list[bytes]:
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    return list(
        map(b"".join, zip(lengths, crc.masked(lengths), payloads, crc.masked(payloads)))
    )


def _serialize_payload(doc_id: int | None, packed_ids: bytes, id_width: int) -> bytes:
    header = struct.pack(PAYLOAD_HEADER, doc_id or 0, doc_id is not None, id_width)
    return header + np.frombuffer(packed_ids, ID_TYPE).astype(f"<u{id_width}").tobytes()


def _parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, id_width = struct.unpack_from(PAYLOAD_HEADER, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{id_width}", offset=struct.calcsize(PAYLOAD_HEADER)
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use on executors."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _build_encoder(definition: str) -> CachingEncoder:
    tokenizer = load_tokenizer(definition)

    def encode(texts: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        return pack_ids(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            np.fromiter(map(len, ids), np.int64),
        )

    return CachingEncoder(tokenizer, encode)


def _write_file(
    batches: Iterator[tuple[pa.Array, list[bytes]]], uri: str, id_width: int
) -> Iterator[pa.RecordBatch]:
    """Write one task's records and yield their index rows. Output goes to a temporary file, renamed on completion."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    task, crc = TaskContext.get(), Crc32c()
    file_system, folder = _resolve_file_system(uri)
    file_name = f"tokens-{task.partitionId():05d}.rec"
    temp_path = f"{folder}/.{file_name}.{task.taskAttemptId()}"
    file_system.create_dir(folder)
    bytes_written = tokens_written = 0
    with file_system.open_output_stream(temp_path, compression=None) as file:
        for doc_ids, sequences in chain([first_batch], batches):
            records = frame_records(
                [
                    _serialize_payload(*record, id_width)
                    for record in zip(doc_ids.to_pylist(), sequences)
                ],
                crc,
            )
            file.write(b"".join(records))
            offsets = bytes_written + lengths_to_offsets(
                [len(record) for record in records]
            )
            starts = tokens_written + lengths_to_offsets(
                [len(ids) // ID_TYPE.itemsize for ids in sequences]
            )
            bytes_written, tokens_written = offsets[-1], starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "file": [file_name] * len(records),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                    "start": starts[:-1],
                    "n_tokens": np.diff(starts),
                }
            )
    file_system.move(temp_path, f"{folder}/{file_name}")


def write_token_records(
    documents: DataFrame,
    destination: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    files: int | None = None,
) -> str:
    """Encode each text with the ``tokenizers`` library, append ``end_id``, write the dataset and return its path.

    ``destination`` must not already exist and defaults to scratch space. At most ``files`` files are written, by
    default one per shuffle partition. Null or empty text is encoded as just ``end_id``, and long text is never split.
    Every row gets a record, including duplicates. Ties on ``doc_id`` are broken by the text hash, and null ids sort
    last. Other columns are ignored. Empty input produces an empty index and no record files.
    """
    spark = documents.sparkSession
    folder = output_folder(spark, destination)
    if folder.exists():
        raise FileExistsError(
            f"{folder} exists already; token records are written to a new folder."
        )
    if not 0 <= end_id < 2**31:
        raise ValueError("The end id must lie between 0 and 2**31 - 1.")
    definition = read_tokenizer(spark, tokenizer_file)
    id_width = (
        2
        if max(end_id, *load_tokenizer(definition).get_vocab().values()) < 2**16
        else 4
    )
    get_encoder = cache_per_worker(spark, _build_encoder, definition)
    uri = folder.uri()
    end_id_bytes = end_id.to_bytes(ID_TYPE.itemsize, "little")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (
                batch["doc_id"],
                [
                    ids + end_id_bytes
                    for ids in get_encoder()(batch["text"]).to_pylist()
                ],
            )
            for batch in rebatch_by_text_size(batches)
        )
        yield from _write_file(encoded_batches, uri, id_width)

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(
        files or shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    index_schema = "doc_id bigint, file string, offset bigint, length bigint, start bigint, n_tokens bigint"
    with short_lived_scratch(spark):
        entries = materialize(sorted_texts.mapInArrow(write_partition, index_schema))
        # The unpartitioned window and the broadcast only handle one row per file.
        preceding_files = Window.orderBy(F.length("file"), "file").rowsBetween(
            Window.unboundedPreceding, -1
        )
        file_starts = (
            entries.groupBy("file")
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .select(
                "file",
                F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0)).alias(
                    "file_start"
                ),
            )
        )
        index = entries.join(F.broadcast(file_starts), "file").withColumn(
            "start", F.col("start") + F.col("file_start")
        )
        index.select(*entries.columns).write.parquet((folder / INDEX_FOLDER).path)
    folder.write_marker(COMPLETION_MARKER)
    return folder.path


def read_index(spark: SparkSession, source: str) -> DataFrame:
    """Read a dataset's index. Requires the completion marker, since an interrupted write may leave a partial index."""
    folder = Folder(spark, source)
    if not (folder / COMPLETION_MARKER).exists():
        raise FileNotFoundError(
            f"{source} holds no complete token records: {folder / COMPLETION_MARKER} does not exist."
        )
    return spark.read.parquet((folder / INDEX_FOLDER).path)


def _read_payloads(
    entries: pa.RecordBatch, file_system: FileSystem, folder: str, crc: Crc32c
) -> list[bytes]:
    """Read and verify the payloads for the given index rows. Contiguous records are fetched in a single read."""
    file_names = entries["file"].to_numpy(zero_copy_only=False)
    offsets = entries["offset"].to_numpy()
    bounds = lengths_to_offsets(entries["length"].to_numpy())
    records = []
    for run_start, run_end in pairwise(run_bounds(file_names, offsets - bounds[:-1])):
        with file_system.open_input_file(f"{folder}/{file_names[run_start]}") as file:
            data = file.read_at(bounds[run_end] - bounds[run_start], offsets[run_start])
        records += [
            data[start:stop]
            for start, stop in pairwise(
                bounds[run_start : run_end + 1] - bounds[run_start]
            )
        ]
    payloads = [record[12:-4] for record in records]
    for name, offset, record, expected in zip(
        file_names, offsets, records, frame_records(payloads, crc)
    ):
        if record != expected:
            raise ValueError(
                f"The record at byte {offset} of {name} is damaged: its length or a checksum is wrong."
            )
    return payloads


def read_token_records(
    spark: SparkSession,
    source: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return ``doc_id, start, token_ids`` for every record, in file order or deterministically shuffled by seed.

    Only index rows are shuffled; each task then fetches its records by offset. Token ids are returned as an array,
    or as binary little-endian 32-bit integers if ``packed`` is set. A corrupt or truncated record fails the read.
    """
    uri = Folder(spark, source).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        location = _resolve_file_system(uri)
        crc = Crc32c()
        for batch in batches:
            for row_slice in slices_by_size(batch["length"].to_numpy(), BLOCK_BYTES):
                doc_ids, sequences = zip(
                    *map(
                        _parse_payload, _read_payloads(batch[row_slice], *location, crc)
                    )
                )
                ids = pack_ids(
                    np.concatenate(sequences), [len(sequence) for sequence in sequences]
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": batch["start"][row_slice],
                        "token_ids": ids if packed else unpack_ids(ids),
                    }
                )

    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )
    entries = read_index(spark, source).select("file", "offset", "length", "start")
    sorted_entries = entries.repartitionByRange(
        shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key)
    return sorted_entries.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}",
    )
