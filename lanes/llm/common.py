"""Helpers shared by the corpus operators: written tables, checkpoints and batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.config import new_version_path, work_dir


def written(df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Writes a new version of `table` under the shared work folder and reads it from there.

    The files outlive lost executors, and what follows does not compute `df` again.
    """
    path = new_version_path(df.sparkSession, table)
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Computes `df` and keeps it in the checkpoint folder, which Spark cleans up itself."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{work_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def by_key(df: DataFrame) -> DataFrame:
    """`df` as a side of a join that sorts both sides by key.

    For tables that grow with the corpus: judged by the size of compressed files or narrow rows, Spark takes some
    of them for small and gathers them on the driver, where they need many times that size.
    """
    return df.hint("merge")


def text_or_empty(name: str = "text") -> Column:
    """The column as text, with nulls as empty texts."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> Column:
    """doc_id, or for rows without one a number from their text, which is higher than usual ids."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2) + F.lit(1 << 62))


def free_name(docs: DataFrame, name: str) -> str:
    """`name`, with underscores before it if `docs` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_slices(column: pa.Array, most: int = 1 << 19) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive UTF-8 texts of about `most` bytes, each with the row it starts at."""
    first, size, texts = 0, 0, []
    for row, text in enumerate(column.cast(pa.large_binary())):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= most:
            yield first, texts
            first, size, texts = row + 1, 0, []
    if texts:
        yield first, texts
