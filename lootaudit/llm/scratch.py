"""Tables that a job stores on its way and removes once they have served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lootaudit.session import checkpoint_dir, run_id

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A folder of one run under the shared checkpoint folder.

    A stored table cuts the lineage like a checkpoint does, but it is compressed, the
    shuffles behind it are freed at once, and it can be removed before the job ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = f"{checkpoint_dir(spark)}/{run_id()}"
        self._stored: list[tuple[DataFrame, str]] = []

    def store(self, table: DataFrame) -> DataFrame:
        """``table``, written once and read back from there."""
        path = f"{self._root}/{len(self._stored)}"
        before = self._spark.conf.get(_FREE_SHUFFLES)
        self._spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            table.write.parquet(path)
        finally:
            self._spark.conf.set(_FREE_SHUFFLES, before)
        stored = self._spark.read.schema(table.schema).parquet(path)
        self._stored.append((stored, path))
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Remove stored tables that nothing reads any more."""
        for stored, name in self._stored:
            if any(stored is table for table in tables):
                path = self._spark._jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
