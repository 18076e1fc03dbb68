"""Open job inputs and outputs stored as Parquet, versioned tables or JDBC tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notesieve.sources.frames import conform_to_schema, spread
from notesieve.sources.jdbc import DatabaseOutput, DatabaseTable
from notesieve.sources.parquet import ParquetTable
from notesieve.sources.schemas import MissingColumnsError
from notesieve.sources.versioned import VersionedTable

# A Parquet file or directory, an upstream job's output directory, or a SQL database table.
FileLocation = str | ParquetTable
Location = FileLocation | DatabaseTable
Output = VersionedTable | DatabaseOutput


def with_aliases(location: Location, aliases: Mapping[str, str]) -> Location:
    """Return the location with a canonical-to-source column mapping, such as ``{"doc_id": "documentsid"}``."""
    return (
        ParquetTable(location, aliases)
        if isinstance(location, str)
        else replace(location, aliases=aliases)
    )


def read_table(
    spark: SparkSession,
    location: Location,
    schema: str | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a table with the given schema, or with its stored schema if none is given.

    Missing columns raise ``MissingColumnsError`` unless they are ``optional``, in which case they read as null.
    """
    if isinstance(location, DatabaseTable):
        return _enforce_schema(location.read(), schema, optional, location.name)
    table = ParquetTable(location) if isinstance(location, str) else location
    versioned = VersionedTable(spark, table.path)
    if versioned.was_started():
        return _enforce_schema(versioned.read(), schema, optional, table.path)
    return (
        table.read(spark, schema, optional)
        if schema
        else spark.read.parquet(table.path)
    )


def read_texts(spark: SparkSession, location: Location, schema: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it if most cores would be idle."""
    return spread(read_table(spark, location, schema))


def open_output(
    spark: SparkSession, location: Location, schema: str, keys: list[str]
) -> Output:
    """Open an output table for appending. Database outputs deduplicate on ``keys``."""
    if isinstance(location, DatabaseTable):
        return DatabaseOutput(location, schema, keys)
    return VersionedTable(spark, location, schema)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the committed snapshot."""
    table = VersionedTable(
        df.sparkSession,
        path,
        ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes),
    )
    table.replace(df)
    return table.read()


def _enforce_schema(
    df: DataFrame, schema: str | None, optional: Collection[str], table_name: str
) -> DataFrame:
    if schema is None:
        return df
    existing_cols = {column.lower() for column in df.columns}
    missing_cols = [
        column
        for column in StructType.fromDDL(schema).names
        if column not in existing_cols
    ]
    if missing_required := [
        column for column in missing_cols if column not in optional
    ]:
        raise MissingColumnsError(table_name, missing_required)
    return conform_to_schema(
        df.withColumns(dict.fromkeys(missing_cols, F.lit(None))), schema
    )
