"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens.plans.workspace import scratch_folder

#: Bytes of text that a task turns into Python objects at a time.
TEXT_AT_ONCE = 2_000_000


def lower_ascii(text: Column) -> Column:
    """The text with the letters A-Z in lower case and all others as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared scratch space and
    read it back, so that later steps neither repeat the work before it nor
    depend on the executors that did it."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row): `row` packs all columns but the text, so that joins
    and added columns cannot clash with any name the table has."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def with_text(packed: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """Unpack `row` around another text; n_chars, where the table has it, follows."""
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return packed.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in columns])


def arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    return to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)


def to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def in_portions(batch: pa.RecordBatch, columns: list[str], size: int = TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts, in these columns, have about `size` bytes together, or one row."""
    lengths = np.zeros(batch.num_rows, np.int64)
    for c in columns:
        if pa.types.is_string(batch.column(c).type) or pa.types.is_binary(batch.column(c).type):
            lengths += pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def add_columns(
    df: DataFrame, carried: list[str], inputs: list[str], rows: Callable[[Iterable[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """The `carried` columns of `df` and new ones computed in Python, a bounded
    part of an Arrow batch at a time.

    `rows` gets an iterator over tuples of the `inputs` (binary columns as
    bytes) and yields one tuple per row, in the order of `schema`. Carried
    columns pass through untouched.
    """
    arrow = arrow_schema(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_portions(whole, inputs)):
            new = to_batch(rows(zip(*[batch.column(c).to_pylist() for c in inputs])), arrow)
            old = [batch.column(c) for c in carried]
            yield pa.RecordBatch.from_arrays([*old, *new.columns], names=[*carried, *new.schema.names])

    target = T.StructType([df.schema[c] for c in carried] + df.sparkSession.createDataFrame([], schema).schema.fields)
    return df.select(*dict.fromkeys([*carried, *inputs])).mapInArrow(run, target)
