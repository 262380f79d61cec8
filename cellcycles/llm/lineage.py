"""Cutting the lineage of intermediate results, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's folder for checkpoints: that in ``spark.checkpoint.dir``, or else one in the warehouse."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
