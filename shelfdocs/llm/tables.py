"""Reading input tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfdocs.session import fresh_work_dir, ship_package


def on_workers(frame: DataFrame) -> DataFrame:
    """The same frame, once its session's Python workers can import this package."""
    ship_package(frame.sparkSession)
    return frame


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialise(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the cluster's shared work folder and read it back.

    This cuts the lineage: what follows survives lost executors without running the
    expensive steps before it again.
    """
    path = fresh_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def unused(frame: DataFrame, name: str) -> str:
    """A column name that the frame does not have yet."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
