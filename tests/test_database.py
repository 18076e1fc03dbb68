"""Tests for JDBC reads and writes against an embedded SQL database."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from notesieve.queries.study import Study
from notesieve.sources import jdbc
from notesieve.sources.frames import create_small_dataframe
from notesieve.sources.jdbc import Database, DatabaseOutput, embedded_database
from tests.brute_force import range_start
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def store(spark, awkward):
    study = Study(spark, awkward.folder)
    with embedded_database(spark) as database:
        database.table("cohort").create(
            study.table("cohort").toDF("DOC_ID", "ROW_ID"), index="row_id"
        )
        database.table("notes").create(study.notes(), index="doc_id")
        yield database


def test_read_partitions_are_balanced_despite_id_gaps(spark, store):
    ids_df = spark.range(40_000).select(
        F.when(F.col("id") > 0, F.col("id")).otherwise(5_000_000_000).alias("row_id")
    )
    table = replace(store, connections=4).table("gapped")
    table.create(ids_df)
    partition_sizes = [
        row["count"]
        for row in table.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 12_000


def test_exists_raises_when_database_is_unreachable(spark, store):
    with pytest.raises(Py4JJavaError):
        Database(spark, "jdbc:derby:memory:absent").table("candidates").exists()


def test_append_inserts_in_batches_without_truncating_long_strings(
    spark, store, monkeypatch
):
    statements = []
    original_execute = Database.execute
    monkeypatch.setattr(jdbc, "ROWS_PER_TRANSACTION", 2)
    monkeypatch.setattr(
        Database,
        "execute",
        lambda self, sql: statements.append(sql) or original_execute(self, sql),
    )
    schema = "row_id bigint, instance_id string, term string"
    rows = [(i * 5_000, "1_0", "_" * 10_000 * i) for i in range(6)]
    output = DatabaseOutput(
        store.table("long_terms"), schema, ["row_id", "instance_id"]
    )
    assert output.append(create_small_dataframe(spark, rows + rows[:2], schema)) == 6
    assert_rows_equal(output.read(), rows)
    assert sum(sql.startswith("INSERT") for sql in statements) > 2
