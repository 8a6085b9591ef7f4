"""Helpers for applying Python functions to text in size-limited batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardlens.llm.corpus import spread, text_or_empty

BATCH_BYTES = 512 * 1024

Annotator = Callable[[list[str]], Iterable[tuple]]
Tool = TypeVar("Tool")


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def annotate(
    docs: DataFrame, make_annotator: Callable[[], Annotator], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl`` using an Arrow UDF, which itself needs no shuffle.

    ``make_annotator`` is called once per task. The annotator takes a list of texts and returns one
    tuple per text. Only the text leaves the JVM, so other columns may have any name and type.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = make_annotator()
        for texts in batches:
            rows = [
                row
                for chunk in slice_by_bytes(texts)
                for row in annotator(texts[chunk].to_pylist())
            ]
            yield pa.array(rows, arrow_type)

    result = F.arrow_udf(annotate_batches, schema)(F.make_valid_utf8(text_or_empty()))
    return spread(docs).drop(*schema.names).select("*", F.inline(F.array(result)))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result.

    Each worker has its own copy of a broadcast variable, shared across its tasks and evicted when
    another job runs.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
