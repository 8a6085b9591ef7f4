"""Binary shards of token ids, with Elias-Fano encoded document boundaries.

::

    <folder>/shards/<name>.ids     concatenated token ids, 16- or 32-bit little-endian
    <folder>/shards/<name>.bounds  document start offsets and the final end offset, Elias-Fano encoded
    <folder>/shards/<name>.docs    the doc_id of each document, as Parquet
    <folder>/manifest              a Parquet table of the shards, in order

Each task attempt writes shards under unique names. Spark commits the manifest last, and it lists
only shards from successful attempts, so partial output from a lost executor is never read.
The folder may be on any filesystem accessible to both Spark and PyArrow.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.batches import cache_per_worker, slice_by_bytes
from wardlens.llm.corpus import spread, text_or_empty
from wardlens.llm.elias_fano import EliasFano
from wardlens.llm.token_encoder import TokenEncoder
from wardlens.operators.sequences import Sequences
from wardlens.scratch import stage_to_parquet
from wardlens.sources import files

MAX_SHARD_TOKENS = 2**27
MAX_SHARD_DOCUMENTS = 2**20

_TEXT_BATCH_BYTES = 8 * 1024 * 1024
_TOKEN_BATCH_SIZE = 2**20
_SHARD_SCHEMA = (
    "task int, sequence int, name string, id_bytes int, n_documents long, n_ids long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    sort_by_id: bool = True,
    shard_ids: int = MAX_SHARD_TOKENS,
) -> None:
    """Tokenize every row, append ``end_id``, and write the token ids to a new folder.

    Documents are sorted by id, nulls last, with ties broken by a hash of the text. If ``sort_by_id``
    is false, input order is kept, which preserves an earlier shuffle and avoids another. Null or
    empty text produces only the end id, and duplicate rows are all written. A shard is closed once
    it reaches ``shard_ids`` tokens; documents never span shards. Executors do not need a copy of the
    tokenizer file.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    make_encoder = cache_per_worker(
        spark, partial(TokenEncoder, tokenizer_json, end_id)
    )
    write_partition = partial(
        _write_shards,
        files.qualify_path(spark, f"{folder}/shards"),
        make_encoder,
        shard_ids,
    )
    ordered = _sort_by_doc_id(texts) if sort_by_id else spread(texts)
    shards = stage_to_parquet(ordered.mapInArrow(write_partition, _SHARD_SCHEMA))
    indexed_shards = Sequences.of(shards, [], ["task", "sequence"]).with_position(
        "shard"
    )
    manifest = indexed_shards.with_running_total("end", F.col("n_ids")).rows.selectExpr(
        "shard", "name", "id_bytes", "n_documents", "n_ids", "end - n_ids AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document in the token files.

    ``start`` is the document's global token offset across all shards. ``ids`` is a binary column of
    token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(files.literal_path(f"{folder}/manifest"))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read_partition = partial(
        _read_shards, files.qualify_path(spark, f"{folder}/shards")
    )
    return manifest.repartition(max(min(n_partitions, manifest.count()), 1)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for the documents in one shard. Does not require a Spark session."""

    def __init__(self, shards_uri: str, name: str, id_bytes: int):
        self._system, folder = FileSystem.from_uri(shards_uri)
        self._stem = f"{folder}/{name}"
        self._id_bytes = id_bytes
        with self._system.open_input_stream(f"{self._stem}.bounds") as source:
            self.bounds = EliasFano.from_bytes(source.read())

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        return self.ids(*self.bounds.between(position, position + 2))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids from shard offset ``start`` up to, but excluding, ``stop``."""
        with self._system.open_input_file(f"{self._stem}.ids") as source:
            data = source.read_at(
                (stop - start) * self._id_bytes, start * self._id_bytes
            )
        return np.frombuffer(data, f"<u{self._id_bytes}", stop - start)

    def doc_ids(self) -> pa.Array:
        """Read the document ids in shard order."""
        with self._system.open_input_file(f"{self._stem}.docs") as source:
            return (
                pq.ParquetFile(source)
                .read(use_threads=False)["doc_id"]
                .combine_chunks()
            )


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    # Use the source partition id as the last sort key so duplicate rows can span partitions.
    keyed = docs.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    return keyed.orderBy(F.asc_nulls_last("doc_id"), "tie", "origin").select(
        "doc_id", "text"
    )


def _write_shards(
    uri: str, make_encoder, shard_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    encoder = make_encoder()
    max_bytes = min(_TEXT_BATCH_BYTES, shard_ids)
    chunks = (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], max_bytes)
    )
    for sequence, first_chunk in enumerate(chunks):
        partition_id = TaskContext.get().partitionId()
        name = f"{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex}"
        doc_ids = []
        lengths = [[0]]
        n_ids = 0
        n_documents = 0
        with fs.open_output_stream(f"{folder}/{name}.ids") as sink:
            for chunk in chain([first_chunk], chunks):
                ids, counts = encoder.encode(chunk["text"])
                sink.write(ids)
                doc_ids.append(pa.concat_arrays([chunk["doc_id"]]))
                lengths.append(counts)
                n_ids, n_documents = n_ids + len(ids), n_documents + len(counts)
                if n_ids >= shard_ids or n_documents >= MAX_SHARD_DOCUMENTS:
                    break
        with fs.open_output_stream(f"{folder}/{name}.bounds") as sink:
            sink.write(EliasFano.of(np.cumsum(np.concatenate(lengths))).to_bytes())
        pq.write_table(
            pa.table({"doc_id": pa.chunked_array(doc_ids)}),
            f"{folder}/{name}.docs",
            filesystem=fs,
            use_dictionary=False,
            column_encoding="DELTA_BINARY_PACKED",
        )
        yield pa.record_batch(
            {
                "task": pa.array([partition_id], pa.int32()),
                "sequence": pa.array([sequence], pa.int32()),
                "name": [name],
                "id_bytes": pa.array([encoder.id_type.itemsize], pa.int32()),
                "n_documents": [n_documents],
                "n_ids": [n_ids],
            }
        )


def _read_shards(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(uri, entry["name"], entry["id_bytes"])
        doc_ids = shard.doc_ids()
        offsets = shard.bounds.between(0, len(shard) + 1)
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _TOKEN_BATCH_SIZE, prepend=-1)
        )
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(shard)]):
            bounds = offsets[start : stop + 1]
            ids = shard.ids(bounds[0], bounds[-1]).astype("<u4")
            buffers = map(pa.py_buffer, (4 * (bounds - bounds[0]), ids))
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), stop - start, [None, *buffers]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": packed_ids.cast(pa.binary()),
                }
            )
