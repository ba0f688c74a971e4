"""User code in Spark plans: scalar functions, aggregators, partition-wise maps, writers.

Built-in expressions are always preferred; these are for logic that has no
built-in form. All of them move rows as Arrow batches (pandas), never one
Python call per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.rdd import PythonEvalType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import DataType, StructType


def apply_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
              return_type: DataType | str) -> str:
    """Register a vectorized scalar function under ``name`` for SQL and return the name."""
    spark.udf.register(name, pandas_udf(fn, return_type, PythonEvalType.SQL_SCALAR_PANDAS_UDF))
    return name


def apply_sql_udaf(spark: SparkSession, name: str, fn: Callable[..., object],
                   return_type: DataType | str, arrow: bool = False) -> str:
    """Register a grouped aggregate (a whole group's values in, one series per argument; one value out) for SQL.

    Each group is held in memory at once; for groups that can be large use
    :func:`apply_aggregator`, which merges partial buffers instead. With
    ``arrow`` the values come as Arrow arrays, at a fifth of the cost per group.
    """
    make, kind = ((arrow_udf, PythonEvalType.SQL_GROUPED_AGG_ARROW_UDF) if arrow
                  else (pandas_udf, PythonEvalType.SQL_GROUPED_AGG_PANDAS_UDF))
    spark.udf.register(name, make(fn, return_type, kind))
    return name


def apply_aggregator(df: DataFrame, keys: Sequence[str], value: str,
                     zero: Callable[[], dict], update: Callable[[dict, pd.Series], dict],
                     merge: Callable[[dict, dict], dict], finish: Callable[[dict], object],
                     buffer_schema: str, result: str) -> DataFrame:
    """A user-defined mergeable aggregate, computed like Spark's own.

    Each partition folds its rows into one buffer per key (``update``) before
    the shuffle, so a key with a huge share of the rows sends one small buffer
    per task; after the shuffle the buffers of a key are combined (``merge``)
    and turned into the result (``finish``). ``buffer_schema`` is the DDL of
    the buffer's fields; ``result`` is ``"<name> <type>"``.
    """
    keys = list(keys)
    key_schema = df.select(*keys).schema
    buffer_fields = [f.strip().split()[0] for f in buffer_schema.split(",")]
    partial_schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in key_schema] + [buffer_schema])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffers: dict = {}
        for pdf in batches:
            for key, group in pdf.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                buffers[key] = update(buffers.get(key, zero()), group[value])
        rows = [{**dict(zip(keys, k)), **b} for k, b in buffers.items()]
        yield pd.DataFrame(rows, columns=keys + buffer_fields)

    out_name = result.split()[0]
    out_schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in key_schema] + [result])

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, buffer = None, zero()
        for pdf in batches:
            done = []
            for *key, rec in zip(*[pdf[k] for k in keys], pdf[buffer_fields].to_dict("records")):
                key = tuple(None if pd.isna(k) else k for k in key)
                if held is not None and key != held:
                    done.append((*held, finish(buffer)))
                    buffer = zero()
                held, buffer = key, merge(buffer, rec)
            yield pd.DataFrame(done, columns=[*keys, out_name])
        if held is not None:
            yield pd.DataFrame([(*held, finish(buffer))], columns=[*keys, out_name])

    partials = df.select(*keys, value).mapInPandas(partial, partial_schema)
    # A key's buffers follow one another, so a task holds one merged buffer at a time.
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(final, out_schema)


def map_partitions(df: DataFrame, fn: Callable[[int, Iterator], Iterator], schema: StructType | str,
                   arrow: bool = False) -> DataFrame:
    """Iterator-to-iterator user code per partition; ``fn`` also gets the partition index.

    Batches are pandas frames, or Arrow record batches with ``arrow``, which
    keep integers exact in columns that hold nulls.
    """

    def run(batches: Iterator) -> Iterator:
        yield from fn(TaskContext.get().partitionId(), batches)

    return df.mapInArrow(run, schema) if arrow else df.mapInPandas(run, schema)


def write_partitions(df: DataFrame, open_writer: Callable[[int], object]) -> int:
    """Send every partition to a writer opened once per partition on the executor; returns the rows sent.

    ``open_writer(partition_id)`` returns an object with ``write(batch)``, which
    takes an Arrow record batch, and ``close()``. A task that fails is run again,
    so a store must take the same rows twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, rows = open_writer(TaskContext.get().partitionId()), 0
        try:
            for batch in batches:
                writer.write(batch)
                rows += batch.num_rows
        finally:
            writer.close()
        yield pa.RecordBatch.from_pydict({"rows": [rows]})

    return df.mapInArrow(run, "rows long").agg(F.sum("rows")).first()[0] or 0
