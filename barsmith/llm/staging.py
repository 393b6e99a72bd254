"""Intermediate tables in the shared folder, and Arrow passes over text columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsmith.session import shared_dir


def staging_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder; whatever is written there is deleted when Spark ends."""
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop)
    return path


#: Spark setting by which a job's shuffle files go when it ends, not when its DataFrame is forgotten.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside delete their shuffle files when they end."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def _written(df: DataFrame, name: str, compression: str) -> tuple[DataFrame, str]:
    path = staging_path(df.sparkSession, name)
    with passing_shuffles(df.sparkSession):
        df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stage(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once and read it back: later steps neither repeat nor depend on its work."""
    return _written(df, name, compression)[0]


def stage_for_now(df: DataFrame, name: str, compression: str = "snappy") -> tuple[DataFrame, Callable[[], None]]:
    """As ``stage``, with a function that deletes the table, to be called when nothing reads it any more."""
    staged, path = _written(df, name, compression)

    def delete() -> None:
        hadoop = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        hadoop.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(hadoop, True)

    return staged, delete


def text_column(docs: DataFrame, name: str = "text"):
    """The text column, with null in its place if it isn't text."""
    return F.col(f"`{name}`").cast("string").alias(name)


def add_columns(docs: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], ddl: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with computed columns at its end; columns in ``drop`` are read but not returned.

    ``compute`` gets each Arrow batch and returns an array for every column in ``ddl``. A column
    that ``docs`` already has under a computed name is replaced.
    """
    added = StructType.fromDDL(ddl)
    kept = [f for f in docs.schema if f.name not in added.names and f.name not in drop]
    docs = docs.select(*[f"`{f.name}`" for f in docs.schema if f.name not in added.names])
    schema = StructType(kept + added.fields)
    arrow = to_arrow_schema(schema)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = compute(batch)
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            columns += [new[n] for n in arrow.names[len(names) :]]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, arrow.types)], schema=arrow)
            # Workers outlive their tasks; what they hold back adds to the next job's memory.
            del batch, new, columns
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, schema)
