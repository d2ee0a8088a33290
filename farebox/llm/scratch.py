"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.store import checkpoint_folder, hadoop_path


class Scratch:
    """Tables that cut the lineage of a long job, so that a lost executor costs
    a retry of the current step only.

    They are parquet folders under ``spark.checkpoint.dir``. ``drop`` removes
    one that no later step reads; the others go when the session's JVM ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
        self._tables: dict[int, tuple[DataFrame, str]] = {}
        path, files = hadoop_path(spark, self.root)
        files.deleteOnExit(path)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the stored table."""
        folder = f"{self.root}/{len(self._tables)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        table = self.spark.read.schema(df.schema).parquet(folder)
        self._tables[id(table)] = (table, folder)
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table that this object wrote."""
        path, files = hadoop_path(self.spark, self._tables.pop(id(table))[1])
        files.delete(path, True)
