"""Tables written below the shared folder, so that later steps start there."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from formcast.session import table_path


def stage_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared folder. Each call gets its own, so
    runs side by side or a failed run don't disturb each other. What is written
    there stays until whoever runs the job clears the shared folder."""
    return table_path(spark, "_stages", f"{name}-{uuid.uuid4().hex}")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back."""
    target = stage_path(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
