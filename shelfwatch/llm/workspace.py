"""Intermediate tables of a job, written as Parquet to the folder that all executors share.

A written table cuts the lineage, so a lost executor never causes more than the current
step to run again, and it takes less room than a checkpoint of rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint_dir


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that none can clash with a column that an operator adds."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])


class Workspace:
    """A new folder under the checkpoint folder for the tables of one run."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self.path = f"{checkpoint_dir(self.spark).rstrip('/')}/work-{uuid.uuid4().hex}"
        self.written: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        path = f"{self.path}/{len(self.written)}"
        df.write.parquet(path)
        self.written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables saved here that nothing needs any more."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for table in tables:
            place = next((path for path in self.written if any(f"{path}/" in file for file in table.inputFiles())), None)
            if place is not None:
                folder = hadoop(place)
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
