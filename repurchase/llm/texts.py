"""Helpers shared by the text operators: reading a table, streaming texts through
Python in Arrow batches and a bounded memo for per-word results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, so other columns can't clash; a null text is empty."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it returns the new columns by name."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(_struct(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = function(batch)
            yield pa.RecordBatch.from_arrays(
                [_array(columns[field.name], field.type) for field in arrow], names=arrow.names
            )

    return df.mapInArrow(run, schema)


def _struct(schema: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(schema)


def _array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, (pa.Array, pa.ChunkedArray)) else pa.array(values, kind)


class Memo(dict):
    """``function``'s results by argument, emptied whenever it holds ``limit`` of them.

    Arguments longer than ``longest``, such as texts without spaces, aren't kept. Both
    cost repeated work, never a result, and bound a worker's memory."""

    def __init__(self, function: Callable, limit: int = 1_000_000, longest: int = 64):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.function(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df``, marked for broadcasting if it has at most ``max_rows`` rows. ``df`` is counted, so it should be stored."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
