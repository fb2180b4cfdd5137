"""Token ids in files of length-delimited binary records, with an offset index.

A record file is a row of frames. Each frame holds the payload's length (8
bytes), a masked checksum of these bytes (4), the payload, and its masked
checksum (4); all numbers are little-endian. The payload starts with the size
of an id, 2 or 4 bytes, and the ids follow. A checksum is a CRC-32, rotated
right by 15 bits with a constant added, so that the checksum of data that
holds checksums stays meaningful.

The index is a Parquet table beside the files. It tells where each document's
frame lies, so a reader can take documents in any order. Files are listed in no
other place: what a failed or repeated task left behind is never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.llm.batches import read_documents
from moodscope.llm.tokenizing import read_tokenizer, tokenizer_path, word_encoder
from moodscope.session import work_dir

END_ID = 2
# This job keeps more words than usual: encoding is nearly all of its work.
KNOWN_WORDS = 600_000
_BATCH = 256  # texts encoded at once, and index rows that leave together
_INDEX = "doc_id bigint, part int, file string, offset bigint, length bigint, start_in_part bigint, n_tokens bigint"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = len(payload).to_bytes(8, "little")
    return b"".join([size, masked_checksum(size).to_bytes(4, "little"), payload, masked_checksum(payload).to_bytes(4, "little")])


def unframe(record: bytes) -> bytes:
    """The payload of a frame; a damaged frame is an error."""
    size, payload = record[:8], record[12:-4]
    if (
        int.from_bytes(size, "little") != len(payload)
        or int.from_bytes(record[8:12], "little") != masked_checksum(size)
        or int.from_bytes(record[-4:], "little") != masked_checksum(payload)
    ):
        raise ValueError("a record does not match its length or checksum")
    return payload


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids in two bytes each if all fit, else in four."""
    small = not len(ids) or ids.max() < 1 << 16
    return (b"\x02" if small else b"\x04") + ids.astype("<u2" if small else "<u4").tobytes()


def unpack_ids(payload: bytes) -> np.ndarray:
    return np.frombuffer(payload, "<u2" if payload[0] == 2 else "<u4", offset=1)


def write_records(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encodes all documents into record files in ``folder``, in ascending order of doc_id; returns the index.

    Each text is followed by ``end_id``; a null or empty text is that id alone.
    Documents without an id come first, and rows with equal ids are ordered by
    text. ``folder`` must be reachable from all executors.
    """
    definition = read_tokenizer(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        system, path = FileSystem.from_uri(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        encoder, out, offset, start = word_encoder(definition, KNOWN_WORDS), None, 0, 0
        for batch in (b.slice(k, _BATCH) for b in batches for k in range(0, b.num_rows, _BATCH)):
            if out is None:
                system.create_dir(path, recursive=True)
                out = system.open_output_stream(f"{path}/{name}")
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode([t or "" for t in batch["text"].to_pylist()])):
                record = frame(pack_ids(np.append(ids, np.uint32(end_id))))
                out.write(record)
                rows.append((doc_id, part, name, offset, len(record), start, len(ids) + 1))
                offset, start = offset + len(record), start + len(ids) + 1
            types = [pa.int64(), pa.int32(), pa.string(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_names())
        if out is not None:
            out.close()

    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return documents.sparkSession.read.parquet(f"{folder}/index")


def _names() -> list[str]:
    return [column.split()[0] for column in _INDEX.split(", ")]


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, part, start_in_part, n_tokens, ids) of the indexed documents, read from their files in any order.

    ``ids`` are little-endian unsigned 32-bit integers. Every checksum is verified.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        name, file = None, None
        for batch in (b.slice(k, _BATCH) for b in batches for k in range(0, b.num_rows, _BATCH)):
            ids = []
            for row_file, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if row_file != name:
                    name, file = row_file, system.open_input_file(f"{path}/{row_file}")
                ids.append(unpack_ids(unframe(file.read_at(length, offset))).astype("<u4"))
            columns = [batch[c] for c in ("doc_id", "part", "start_in_part")]
            columns += [pa.array(map(len, ids), pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])

    return index.mapInArrow(read, "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids binary")


def part_starts(index: DataFrame) -> DataFrame:
    """(part, part_start): the number of ids in all files before each one. One row per file."""
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    return sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))


def token_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the whole documents table as record files and reads them back: place, length and checksum of each."""
    folder = work_dir(spark, "token-records")
    documents = read_documents(spark, tables_dir)
    index = write_records(documents, folder, tokenizer_path("byte_bpe_50k.json"))
    return (
        read_records(index, folder)
        .join(F.broadcast(part_starts(index)), "part")
        .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", F.crc32("ids").alias("ids_crc32"))
    )
