"""Input tables and the shared folder of the training-data jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chainsmith.session import ensure_checkpoint_dir, shared_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back, so that later steps don't recompute it."""
    path = f"{shared_dir(df.sparkSession)}/training-data/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """``df`` written once to the shared folder as a table in buckets of ``key``, so that grouping by it moves no rows."""
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{shared_dir(spark)}/training-data/{table}"
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(table)
    return spark.table(table)


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once into a reliable checkpoint on shared storage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
