"""Reading documents inside Arrow tasks, shared by the text jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import new_output_folder


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the id and the text of ``docs``; a missing text is an empty one.

    Taking these two columns first keeps any other column, whatever its name,
    out of the job and out of the Parquet scan.
    """
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def record_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def slices(texts: list[str], characters: int = 4_000_000) -> Iterator[list[str]]:
    """``texts`` in parts of about so many characters, to bound a task's memory."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about so many bytes of ``text``, without copying."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        start, reached = 0, 0
        while start < batch.num_rows:
            stop = max(int(np.searchsorted(ends, reached + size, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start, reached = stop, int(ends[stop - 1])


def growing(df: DataFrame) -> DataFrame:
    """``df``, to be joined as a table that grows with the input.

    Such a join sorts both sides. Spark would else judge by an estimate whether to
    copy one to every task by way of the driver, and for lists and texts that
    estimate is far too low.
    """
    return df.hint("merge")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder.

    It is computed once, and a lost executor costs no more than its own tasks.
    """
    path = new_output_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
