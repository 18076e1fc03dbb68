"""DataFrame helpers for schema conformance, repartitioning and small transfers to and from the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small configuration table to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so the optimizer has size statistics and no Python worker is started."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def conform_to_schema(df: DataFrame, schema: str, *extra_cols: str) -> DataFrame:
    """Select and cast the schema's columns in schema order, followed by any ``extra_cols``."""
    fields = StructType.fromDDL(schema).fields
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in fields),
        *extra_cols,
    )


def has_few_splits(df: DataFrame) -> bool:
    """Return whether the input's partition count is at most half the default parallelism."""
    return (
        df.rdd.getNumPartitions() * 2 <= df.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input has few splits; otherwise avoid the shuffle."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_few_splits(df)
        else df
    )
