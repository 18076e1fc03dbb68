"""Partitioned JDBC reads and idempotent appends."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import pairwise

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notesieve.sources.frames import conform_to_schema, create_small_dataframe
from notesieve.sources.schemas import MissingColumnsError
from notesieve.sources.scratch import materialize, is_local_mode

# An id histogram is computed in the database to choose partition bounds with balanced row counts.
_MIN_BUCKET_WIDTH = 1_000
_MAX_BUCKETS = 1_000_000

_RANGES_PER_QUERY = 40
_INSERT_BATCH_SIZE = 5_000
ROWS_PER_TRANSACTION = 200_000

# Strings default to an unbounded text type that many databases cannot compare. Keys are short
# and must be comparable, so they use VARCHAR.
_KEY_LENGTH = 255

# A half-open id range, where None means unbounded.
IdRange = tuple[int | None, int | None]
ALL_IDS: Sequence[IdRange] = ((None, None),)

# Derby signals a successful database drop by raising an exception with this SQLSTATE.
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties, and the maximum number of concurrent connections per job."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def table(self, name: str) -> DatabaseTable:
        """Return a reference to a table or view; ``name`` uses the database's SQL syntax."""
        return DatabaseTable(self, name)

    def query(
        self, relation: str, partition_predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table or an aliased subquery, with one partition per SQL predicate."""
        predicates = (
            None if partition_predicates is None else list(partition_predicates)
        )
        properties = {"fetchsize": "1000", **self.properties}
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    def execute(self, sql: str) -> int:
        """Execute a statement in its own transaction and return the number of affected rows."""
        with self.connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            return statement.executeUpdate(sql)

    def connect(self) -> closing:
        """Open a ``java.sql.Connection`` for use in a ``with`` block."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def reports_missing_table(self, error: Py4JJavaError) -> bool:
        """Return whether the underlying ``SQLException`` is a table-not-found error."""
        cause = error.java_exception
        while cause and not is_instance_of(
            self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
        ):
            cause = cause.getCause()
        return cause is not None and self.dialect.isObjectNotFoundException(cause)

    @cached_property
    def dialect(self):
        """Spark's JDBC dialect for this database."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)


@dataclass(frozen=True)
class DatabaseTable:
    """A table or view in a :class:`Database`, with case-insensitive column names.

    ``aliases`` maps canonical column names to alternative names the source may use.
    """

    database: Database
    name: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table exists. Connection errors are propagated."""
        try:
            return bool(self.database.query(self.name).columns)
        except Py4JJavaError as error:
            if self.database.reports_missing_table(error):
                return False
            raise

    def require(self, schema: str) -> None:
        """Raise ``MissingColumnsError`` if the table lacks any column in ``schema``."""
        if missing := [
            name
            for name in StructType.fromDDL(schema).names
            if name not in self._stored_names
        ]:
            raise MissingColumnsError(self.name, missing)

    def column(self, name: str) -> str:
        """Return the source column name, quoted for the database's SQL dialect."""
        if name not in self._stored_names:
            raise MissingColumnsError(self.name, [name])
        return self.database.dialect.quoteIdentifier(self._stored_names[name])

    def read(
        self, schema: str | None = None, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table in parallel, by default partitioning on ``row_id`` or, if absent, ``doc_id``."""
        id_cols = [name for name in ("row_id", "doc_id") if name in self._stored_names]
        if predicates is None and id_cols:
            predicates = self.slices(id_cols[0])
        source_df = self.database.query(self.name, predicates)
        df = source_df.select(
            *(
                source_df[f"`{source_name}`"].alias(name)
                for name, source_name in self._stored_names.items()
            )
        )
        return conform_to_schema(df, schema) if schema else df

    def read_listed_in(
        self, cohort: DatabaseTable, schema: str, spans: Sequence[IdRange] = ALL_IDS
    ) -> DataFrame:
        """Read rows whose ``doc_id`` appears in ``cohort`` within the ``row_id`` ranges in ``spans``.

        Each partition query deduplicates its ids before joining, so it does not transfer the same text repeatedly.
        """
        select_list = ", ".join(
            f"n.{self.column(name)}" for name in StructType.fromDDL(schema).names
        )
        partition_dfs = (
            self.database.query(
                f"(SELECT {select_list} FROM (SELECT DISTINCT {cohort.column('doc_id')} AS id FROM {cohort.name}"
                f" WHERE {predicate}) listed JOIN {self.name} n ON n.{self.column('doc_id')} = listed.id) part"
            )
            for predicate in cohort.slices("row_id", spans)
        )
        empty_df = create_small_dataframe(self.database.spark, [], schema)
        combined_df = reduce(
            DataFrame.union,
            (
                conform_to_schema(df.toDF(*empty_df.columns), schema)
                for df in partition_dfs
            ),
            empty_df,
        )
        return combined_df.coalesce(self.database.connections)

    def slices(
        self,
        id_column: str,
        spans: Sequence[IdRange] = ALL_IDS,
        parts: int | None = None,
    ) -> list[str]:
        """Build SQL predicates that split the ascending id ranges in ``spans`` into ``parts`` balanced partitions.

        Ids are clustered with wide gaps, so equal-width ranges would cause severe partition skew.
        Each row in ``spans`` matches exactly one predicate, and null ids sort first.
        """
        if not spans:
            return []
        column = self.column(id_column)
        bounds = [
            (-math.inf if low is None else low, math.inf if high is None else high)
            for low, high in spans
        ]
        split_points = self._quantiles(
            column,
            _build_range_predicate(column, bounds[0][0], bounds[-1][1]),
            parts or self.database.connections,
        )
        predicates = []
        for start, end in pairwise([-math.inf, *split_points, math.inf]):
            overlaps = ((max(low, start), min(high, end)) for low, high in bounds)
            clauses = [
                _build_range_predicate(column, low, high)
                for low, high in overlaps
                if low < high
            ]
            predicates += (
                " OR ".join(clauses[i : i + _RANGES_PER_QUERY])
                for i in range(0, len(clauses), _RANGES_PER_QUERY)
            )
        return predicates

    def create(
        self, rows: DataFrame, keys: Sequence[str] = (), index: str | None = None
    ) -> None:
        """Create the table from ``rows``, with comparable types for ``keys`` and an optional index on ``index``."""
        options = {
            "numPartitions": self.database.connections,
            "batchsize": _INSERT_BATCH_SIZE,
        }
        if string_keys := [
            name for name, dtype in rows.dtypes if dtype == "string" and name in keys
        ]:
            options["createTableColumnTypes"] = ", ".join(
                f"{name} VARCHAR({_KEY_LENGTH})" for name in string_keys
            )
        writer = rows.write.options(**options)
        writer.jdbc(
            self.database.url, self.name, properties=dict(self.database.properties)
        )
        if index:
            index_name = f"index_{uuid.uuid4().hex[:16]}"
            self.database.execute(
                f"CREATE INDEX {index_name} ON {self.name} ({self.column(index)})"
            )

    def _quantiles(self, column: str, predicate: str, parts: int) -> list[int]:
        """Return distinct id boundaries that split the rows matching ``predicate`` into roughly equal partitions."""
        filtered_table = f"{self.name} WHERE {predicate}"
        stats_query = f"(SELECT COUNT({column}) AS n, MIN({column}) AS low, MAX({column}) AS high FROM {filtered_table}) extent"
        n_rows, low, high = self.database.query(stats_query).first()
        if parts == 1 or not n_rows:
            return []
        bucket_width = _MIN_BUCKET_WIDTH
        if n_rows > _MAX_BUCKETS:
            bucket_width = max(bucket_width, int(high - low) // _MAX_BUCKETS)
        histogram_df = self.database.query(
            f"(SELECT MIN(id) AS first_id, COUNT(*) AS n FROM (SELECT {column} AS id,"
            f" FLOOR({column} / {bucket_width}) AS bucket FROM {filtered_table}) ids GROUP BY bucket) buckets"
        ).toDF("first_id", "n")
        fractions = [i / parts for i in range(1, parts)]
        quantiles = histogram_df.agg(
            F.percentile("first_id", fractions, F.col("n").cast("long"))
        ).first()[0]
        return sorted({min(int(quantile), int(high)) for quantile in quantiles})

    @cached_property
    def _stored_names(self) -> dict[str, str]:
        """Mapping from canonical column names to source column names."""
        names = {name.lower(): name for name in self.database.query(self.name).columns}
        renamed = {
            name: names.pop(alias.lower())
            for name, alias in self.aliases.items()
            if alias.lower() in names
        }
        return names | renamed


@dataclass(frozen=True)
class DatabaseOutput:
    """A JDBC sink that deduplicates on ``keys``, which must be non-null."""

    table: DatabaseTable
    schema: str
    keys: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.table.exists()

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return create_small_dataframe(self.table.database.spark, [], self.schema)
        return self.table.read(self.schema)

    def append(self, rows: DataFrame) -> int:
        """Insert rows whose keys are not already present and return the number inserted.

        A task that commits and then loses its executor is retried, so direct writes could create
        duplicates. Tasks write to a staging table instead, tagging each copy of a row with a random UUID.
        The copy with the lowest UUID is then inserted for each new key, in one transaction per range
        of the first key column.
        """
        rows = materialize(conform_to_schema(rows, self.schema))
        n_rows = rows.count()
        if not n_rows:
            return 0
        database = self.table.database
        target = self.table
        first_key = self.keys[0]
        if not target.exists():
            target.create(rows.limit(0), self.keys, first_key)
        namespace, dot, _ = target.name.rpartition(".")
        staging = database.table(f"{namespace}{dot}staging_{uuid.uuid4().hex[:16]}")
        try:
            # Spark's built-in uuid() would generate the same values on a task retry.
            tagged_df = rows.withColumn(
                "copy_mark", F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
            )
            staging.create(tagged_df, [*self.keys, "copy_mark"], first_key)
            predicates = staging.slices(
                first_key, parts=math.ceil(n_rows / ROWS_PER_TRANSACTION)
            )
            return sum(
                database.execute(self._move(staging, rows.columns, predicate))
                for predicate in predicates
            )
        finally:
            if staging.exists():
                database.execute(f"DROP TABLE {staging.name}")

    def _move(
        self, staging: DatabaseTable, columns: Sequence[str], predicate: str
    ) -> str:
        def build_key_subquery(other: DatabaseTable) -> str:
            join_condition = " AND ".join(
                f"o.{other.column(key)} = s.{staging.column(key)}" for key in self.keys
            )
            return f"SELECT 1 FROM {other.name} o WHERE {join_condition}"

        uuid_col = staging.column("copy_mark")
        return (
            f"INSERT INTO {self.table.name} ({', '.join(map(self.table.column, columns))})"
            f" SELECT {', '.join(map(staging.column, columns))} FROM {staging.name} s"
            f" WHERE ({predicate}) AND NOT EXISTS ({build_key_subquery(self.table)})"
            f" AND NOT EXISTS ({build_key_subquery(staging)} AND o.{uuid_col} < s.{uuid_col})"
        )


def _build_range_predicate(column: str, low: float, high: float) -> str:
    upper_clause = f"{column} < {high}" if high < math.inf else "1 = 1"
    return (
        f"({column} >= {low} AND {upper_clause})"
        if low > -math.inf
        else f"({upper_clause} OR {column} IS NULL)"
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database for trial runs and drop it on exit.

    It runs in the driver JVM and opens no port, so it only works in local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot see an embedded database; supply the address of a shared one"
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:notesieve_{uuid.uuid4().hex}"
    with Database(spark, f"{url};create=true").connect():
        pass
    try:
        yield Database(spark, url, connections=spark.sparkContext.defaultParallelism)
    finally:
        try:
            Database(spark, f"{url};drop=true").connect()
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
