"""Parquet inputs with schema validation.

Spark fills missing columns with nulls, so a misnamed column would silently produce a run with no matches.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from notesieve.sources import files
from notesieve.sources.schemas import MissingColumnsError

_PARTITION_FOLDER = re.compile(r"/([^/=]+)=")


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file, directory or glob. ``aliases`` maps canonical column names to alternative source names."""

    path: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, schema: str, optional: Collection[str] = ()
    ) -> DataFrame:
        """Read the schema's columns under their canonical names. Only ``optional`` columns may be missing."""
        df = spark.read.schema(schema).parquet(self.path)
        source_schema = self.stored_schema(df, optional)
        if source_schema.names == df.columns:
            return df
        return (
            spark.read.schema(source_schema)
            .parquet(self.path)
            .withColumnsRenamed(dict(zip(source_schema.names, df.columns)))
        )

    def stored_schema(
        self, df: DataFrame, optional: Collection[str] = ()
    ) -> StructType:
        """Return the schema of ``df`` with column names resolved against its first and last input files.

        If there are no input files, the aliases are used.
        """
        paths = sorted(map(unquote, df.inputFiles()))
        columns_per_file = [
            _column_names(df.sparkSession, path) for path in {*paths[:1], *paths[-1:]}
        ]

        def is_present(name: str) -> bool:
            return all(name.lower() in columns for columns in columns_per_file)

        source_names = {name: name for name in df.columns}
        source_names |= {
            name: alias
            for name, alias in self.aliases.items()
            if name in source_names and is_present(alias)
        }
        if missing := [
            name
            for name in source_names
            if not is_present(source_names[name]) and name not in optional
        ]:
            raise MissingColumnsError(self.path, missing)
        return StructType(
            [
                StructField(source_names[column.name], column.dataType)
                for column in df.schema
            ]
        )


def _column_names(spark: SparkSession, path: str) -> set[str]:
    return {
        name.lower()
        for name in (
            *files.read_parquet_columns(spark, path),
            *_PARTITION_FOLDER.findall(path),
        )
    }
