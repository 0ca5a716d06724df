"""Write large intermediate results to storage and clean up the shuffle files used to compute them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.runtime import new_scratch_path

type Store = Callable[[DataFrame], DataFrame]


def write_and_release(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like `write_and_read`, but delete the shuffle files for `df` immediately instead of at garbage collection.

    The cleanup setting is session-wide, so the write runs in a separate session.
    """
    spark = df.sparkSession
    view_name = f"larder_{uuid.uuid4().hex}"
    path = path or new_scratch_path(spark, "rows")
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            write_session.conf.set(key, value)
    write_session.conf.set(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    df.createGlobalTempView(view_name)
    try:
        view_df = write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        view_df.write.parquet(path, compression="zstd")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that stores DataFrames in a dedicated scratch directory, which is deleted on exit."""
    scratch_dir = new_scratch_path(spark, "counts")
    try:
        yield lambda df: write_and_release(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
