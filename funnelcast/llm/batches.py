"""Apply Python functions to text columns in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from funnelcast.llm.text import null_to_empty

# Approximate size of each chunk of texts. A single text that exceeds it is never split.
CHUNK_BYTES = 1 << 20

# An odd 64-bit multiplier with well-distributed bits, for vectorized hashing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    df: DataFrame, func: Callable[[list[bytes]], Iterable[Sequence[Any]]], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, computed by applying ``func`` to each chunk of UTF-8 texts.

    ``func`` returns one sequence per column, with one value per text. Nulls are passed as empty text.
    """
    added_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(added_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            result = chunk.drop_columns("text")
            for field, values in zip(
                fields, func(chunk["text"].to_pylist()), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return with_text_as_bytes(df).mapInArrow(
        process_batches, StructType([*df.drop("text").schema, *added_schema])
    )


def make_text_udf(
    func: Callable[[list[bytes]], Sequence[Any]], data_type: str
) -> Callable[[str], Column]:
    """Wrap ``func`` as an Arrow UDF over a text column.

    ``func`` takes a chunk of UTF-8 texts and returns one value per text. Nulls are passed as empty text.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [pa.array(func(chunk["text"].to_pylist()), arrow_type) for chunk in chunks]
        )

    return lambda column: arrow_udf(process_batch, data_type)(
        null_to_empty(column).cast("binary")
    )


def with_text_as_bytes(df: DataFrame) -> DataFrame:
    """Cast ``text`` to binary, replacing nulls with empty text.

    With bytes, Python splits and lowercases using ASCII rules only, and malformed text cannot cause decoding errors.
    """
    return df.withColumn("text", null_to_empty("text").cast("binary"))


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the batches into non-empty chunks, each holding about ``CHUNK_BYTES`` of ``text``."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // CHUNK_BYTES
        )
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
