"""Cutting the lineage of intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the session's shared checkpoint folder and read from there.

    The folder is the one in ``spark.checkpoint.dir``; where none is set, a
    folder in the warehouse is used.  The copy survives the loss of executors,
    and Spark knows its size, so it broadcasts small copies in joins by itself.
    It is deleted when the session's process ends.
    """
    context, conf = df.sparkSession.sparkContext, df.sparkSession.conf
    if not context.getCheckpointDir():
        warehouse = conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        context.setCheckpointDir(conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    path = f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)
