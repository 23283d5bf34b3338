"""Write a corpus as bit-packed token files and read it back.

A token directory contains files in the ``bitpacking`` format and a Parquet ``manifest`` table that
lists them in order. Each task attempt writes uniquely named files and only successful attempts are
recorded in the manifest, so executor loss cannot corrupt or duplicate a file.
"""

import re
import urllib.parse
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from windvane.llm.bitpacking import TokenReader, TokenWriter
from windvane.llm.frames import pin, sanitise_text
from windvane.llm.tokenizing import ENCODING_BYTES, Encoder
from windvane.llm.words import chunk_slices, utf8_bytes
from windvane.session import get_shuffle_partitions
from windvane.sources.files import FileSystemClient

_TOKENS_PER_BATCH = 1 << 20

_FILE_METADATA_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def _resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Qualify a path as Spark does, since Arrow treats a path without a scheme as local."""
    qualified_uri = re.sub(r"^s3[an]:", "s3:", FileSystemClient(spark).qualified(path))
    return urllib.parse.quote(qualified_uri, safe="/:@")


def _blocks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[tuple]:
    for batch in batches:
        for chunk in chunk_slices(
            np.diff(utf8_bytes(batch["text"])[1]), ENCODING_BYTES
        ):
            yield batch["doc_id"][chunk], *encoder.encode_documents(
                batch["text"][chunk], eos_id
            )


def _write_files(blocks: Iterator[tuple], uri: str, bit_width: int, file_tokens: int):
    """Write one task's blocks, rolling over to new files as needed, and yield per-file metadata."""
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for file_idx, first_block in enumerate(blocks):
        file_name = f"tokens-{partition_id:08d}-{file_idx:05d}-{attempt_id}.bin"
        with fs.open_output_stream(f"{root}/{file_name}") as stream:
            writer = TokenWriter(stream, bit_width)
            for block in chain([first_block], blocks):
                writer.add_block(*block)
                if writer.n_tokens >= file_tokens:
                    break
            doc_ids = writer.finish()
        metadata = (
            file_name,
            doc_ids[0].as_py(),
            doc_ids[-1].as_py(),
            len(doc_ids),
            writer.n_tokens,
        )
        yield pa.record_batch([[value] for value in metadata], _FILE_METADATA_SCHEMA)


def write_tokens(
    documents_df: DataFrame,
    path: str,
    encoder: Encoder,
    eos_id: int,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Write each document's token ids plus ``eos_id`` in ``doc_id`` order; return the manifest.

    ``path`` must be a new directory on a file system accessible to both Spark and Arrow. A file is
    closed once it reaches ``file_tokens`` tokens, and documents never span files. Token ids use the
    smallest bit width that fits the vocabulary and ``eos_id``.

    Null or empty text is written as ``eos_id`` alone. Null document ids sort first. Rows sharing a
    ``doc_id`` are all written, with a text hash as the tiebreaker for sorting and partitioning.
    Empty input produces an empty manifest and no token files. Other columns are ignored.
    """
    spark = documents_df.sparkSession
    bit_width = max(encoder.highest_id, eos_id, 1).bit_length()
    encoder_bc = spark.sparkContext.broadcast(encoder)
    uri = _resolve_arrow_uri(spark, path)

    def write_partition(batches):
        return _write_files(
            _blocks(batches, encoder_bc.value, eos_id), uri, bit_width, file_tokens
        )

    texts_df = documents_df.select(
        col("doc_id").cast("long"), sanitise_text().alias("text")
    )
    hashed_df = texts_df.withColumn("tie", xxhash64("text"))
    sorted_df = hashed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    files_df = pin(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_FILE_METADATA_SCHEMA)),
        "token_files",
    )

    # The unpartitioned window has only one row per file, and file names sort in document order.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files_df.withColumn("start", start_offset).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: each token file's ``doc_id`` range, counts and ``start`` offset."""
    return spark.read.parquet(f"{path}/manifest")


def _read_file(reader: TokenReader, start_offset: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_slices(np.diff(reader.starts), _TOKENS_PER_BATCH):
        bounds = reader.starts[chunk.start : chunk.stop + 1]
        token_ids = reader.tokens(bounds[0], bounds[-1])
        byte_offsets = (4 * (bounds - bounds[0])).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        columns = {
            "doc_id": reader.doc_ids[chunk],
            "start": start_offset + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
        }
        yield pa.record_batch(columns)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one ``doc_id``, ``start``, ``n_tokens``, ``ids`` row per document.

    ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian
    unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    uri = _resolve_arrow_uri(spark, path)

    def read_partition(batches):
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                yield from _read_file(TokenReader(stream), entry["start"])

    manifest_df = read_manifest(spark, path).select("file", "start")
    return manifest_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
