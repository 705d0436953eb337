"""Partitioned stores that a job fills and later deletes expired rows from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import session


@dataclass(frozen=True)
class Store:
    """A folder of Parquet files in one subfolder per value of the text column ``partition``."""

    folder: str
    schema: T.StructType
    partition: str
    rows: DataFrame

    @classmethod
    def fill(cls, rows: DataFrame, partition: str, name: str) -> Store:
        """Write rows to a new store under the shared folder.

        Each task writes its own rows, sorted by partition, so a partition that
        holds most rows is spread over many files.
        """
        spark = rows.sparkSession
        folder = session.run_dir(spark, name)
        rows.sortWithinPartitions(partition).write.partitionBy(partition).parquet(folder)
        return cls(folder, rows.schema, partition, rows)

    def read(self) -> DataFrame:
        """What the store holds now, with the columns of the rows it was filled with."""
        return self.rows.sparkSession.read.schema(self.schema).parquet(self.folder).select(*self.schema.names)

    def delete(self, expired: DataFrame) -> tuple[int, int]:
        """Delete the rows that ``expired`` marks; returns the numbers of rows before and deleted.

        ``expired`` is :meth:`read` with a boolean column ``expired``. Partitions
        without a kept row are removed whole. Those with both kinds are replaced
        by their kept rows, and all others are left alone. A null mark keeps the
        row. After a failure the same call finishes the work.
        """
        gone = F.coalesce("expired", F.lit(False))
        counts = expired.groupBy(self.partition).agg(F.count("*").alias("rows"), F.count_if(gone).alias("gone")).collect()
        mixed = [r[self.partition] for r in counts if 0 < r.gone < r.rows]
        if mixed:
            kept = expired.where(F.col(self.partition).isin(mixed) & ~gone).select(*self.schema.names)
            (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.partition).parquet(self.folder))
        for row in counts:
            if row.gone == row.rows:
                self._remove(row[self.partition])
        return sum(r.rows for r in counts), sum(r.gone for r in counts)

    def _remove(self, value: str) -> None:
        """Remove one of the subfolders that :meth:`fill` wrote."""
        spark = self.rows.sparkSession
        jvm = spark.sparkContext._jvm
        name = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(self.partition, value)
        path = jvm.org.apache.hadoop.fs.Path(self.folder, name)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
