"""A document store in a shared folder: documents are put by key, and a later put replaces an earlier one."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DocumentWriter:
    """Puts batches of documents, for one partition of one delivery.

    Each writer adds a file of its own, which readers see once it is complete.
    Nothing is overwritten, so tasks may be repeated or run at the same time.
    """

    def __init__(self, folder: str, delivery: int):
        self.fs, self.folder = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))
        self.delivery, self.name, self.writer = delivery, f"{uuid.uuid4().hex}.parquet", None

    def write(self, batch: pa.RecordBatch) -> None:
        table = pa.Table.from_batches([batch]).append_column(
            "delivery", pa.array([self.delivery] * batch.num_rows, pa.int64()))
        if self.writer is None:
            self.fs.create_dir(self.folder, recursive=True)
            self.writer = pq.ParquetWriter(f"{self.folder}/_{self.name}", table.schema, filesystem=self.fs)
        self.writer.write_table(table)

    def close(self) -> None:
        if self.writer is not None:
            self.writer.close()
            self.fs.move(f"{self.folder}/_{self.name}", f"{self.folder}/{self.name}")


def stored_documents(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """What the store holds: for each key the document of its latest delivery."""
    puts = spark.read.parquet(folder)
    columns = [c for c in puts.columns if c != "delivery"]
    return puts.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns), "delivery").alias("_doc")).select("_doc.*")
