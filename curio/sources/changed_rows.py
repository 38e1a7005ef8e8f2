"""A table that batches change, stored so that a batch writes only what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.sources.tables import read_if_written


class ChangedRows:
    """The rows that each batch changed, on top of `start`, the table before any batch.

    Batch N writes the rows it adds or replaces to `path/changes/batch=N`; of the
    rows of one key, that of the latest batch counts. A batch that runs again
    replaces its own rows only. Every `whole_every`-th batch also writes the whole
    table, so that later ones read a bounded number of changes.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, start: DataFrame, whole_every: int = 50):
        self.spark, self.path, self.key, self.start = spark, path, key, start
        self.whole_every = whole_every

    def after(self, batch: int) -> DataFrame:
        """The table after `batch`; after -1, as it was at the start."""
        whole = (batch + 1) // self.whole_every * self.whole_every - 1
        table = self.start if whole < 0 else self.spark.read.parquet(f"{self.path}/whole/{whole}")
        changes = read_if_written(self.spark, f"{self.path}/changes")
        if batch == whole or changes is None:
            return table
        changes = changes.filter(F.col("batch").between(whole + 1, batch))
        return self._replaced(table, changes)

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Stores the rows that `batch` changed (one per key) and returns them as stored."""
        path = f"{self.path}/changes/batch={batch}"
        rows.write.mode("overwrite").parquet(path)
        if (batch + 1) % self.whole_every == 0:
            before = self.after(batch - 1)
            changed = self.spark.read.parquet(path).withColumn("batch", F.lit(batch))
            self._replaced(before, changed).write.mode("overwrite").parquet(f"{self.path}/whole/{batch}")
        return self.spark.read.parquet(path)

    def _replaced(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        columns = table.columns
        latest = changes.groupBy(self.key).agg(F.max_by(F.struct(*columns), "batch").alias("row"))
        same = table.join(latest.select(self.key), self.key, "left_anti").select(*columns)
        return same.unionByName(latest.select("row.*"))
