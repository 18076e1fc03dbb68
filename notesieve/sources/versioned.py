"""Versioned Parquet tables with atomic commits.

A failed Parquet append can leave partial data behind, and an overwrite deletes the old table before
the new one exists. Here each write goes to a new ``commit-...`` directory of plain Parquet files and
becomes visible only once its commit marker exists. Files are never deleted. Tables that use replace
or merge do not support concurrent writers.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.sources import files
from notesieve.sources.frames import conform_to_schema, create_small_dataframe

# Tombstone column for merges: when true, all rows with that key are deleted.
DELETED = "deleted"

# Each merge since the last full snapshot adds read overhead, so compact after this many.
MAX_MERGES = 16

_COMMIT_MARKER = "_COMMITTED"

# This file makes plain Parquet reads of the directory fail rather than mix superseded and current commits.
_NOTICE_FILENAME = "READ-WITH-notesieve-read_table.txt"
_NOTICE_TEXT = b"Only some of these commits are current. Use notesieve.sources.tables.read_table.\n"

_VERSION_DIGITS = 10
_SNAPSHOT_OPERATIONS = ("replace", "compact")
_COMMIT_FOLDER_PATTERN = re.compile(
    r"commit[-=](\d+)-(append|replace|compact|merge)(?:\.(\w+))?-(\w*)-\w+"
)


class _Commit(NamedTuple):
    """Metadata parsed from a commit directory name. ``detail`` is the merge key or the compaction's generation."""

    folder: str
    number: int
    kind: str
    detail: str | None
    tag: str


class VersionedTable:
    """A table of Parquet commits, with atomic append, replace and merge.

    If given, ``schema`` is enforced on write and lets a table that does not exist yet read as empty.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self._latest() is not None

    def was_started(self) -> bool:
        """Return whether the path holds a versioned table, even if its first commit never completed."""
        return any(self._attempts())

    def last_tag(self) -> str | None:
        """Return the latest commit's tag, which lets a restarted writer skip work it already committed."""
        latest = self._latest()
        return latest.tag if latest else None

    def generation(self) -> int:
        """Return the generation number, which changes only when the table is replaced."""
        for commit in self._finished():
            if commit.kind in _SNAPSHOT_OPERATIONS:
                return int(commit.detail or commit.number)
        return 0

    def read(self) -> DataFrame:
        """Read the current snapshot; later commits do not affect the returned DataFrame."""
        active_commits = self._live()
        if not active_commits:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been committed at {self.path}")
            return create_small_dataframe(self.spark, [], self.schema)
        merges = [commit for commit in active_commits if commit.kind == "merge"]
        df = self._scan(active_commits)
        if merges:
            key = merges[0].detail
            latest_merges_df = (
                self._scan(merges)
                .groupBy(F.col(key).alias("_key"))
                .agg(F.max("commit").alias("_last"))
            )
            is_superseded = (F.col(key) == F.col("_key")) & (
                F.col("commit") < F.col("_last")
            )
            df = df.filter(~F.col(DELETED).eqNullSafe(True)).join(
                latest_merges_df, is_superseded, "left_anti"
            )
        return df.drop("commit", DELETED)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df`` to the table."""
        self._commit(self._conform(df), "append", tag)

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``df``."""
        self._commit(self._conform(df), "replace", tag)

    def merge(self, changes_df: DataFrame, key: str, tag: str = "") -> None:
        """Upsert ``changes_df``, replacing all existing rows for each of its non-null ``key`` values.

        Only the changes are written. A row whose optional ``deleted`` column is true is a tombstone:
        it deletes the rows for its key and inserts nothing.
        """
        merges = [commit for commit in self._live() if commit.kind == "merge"]
        if len(merges) >= MAX_MERGES or any(commit.detail != key for commit in merges):
            self.compact()
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        self._commit(self._conform(changes_df, DELETED), f"merge.{key}", tag)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single commit."""
        self._commit(self.read(), f"compact.{self.generation()}", self.last_tag() or "")

    def unused_folders(self) -> list[str]:
        """List superseded and abandoned commit directories, which are safe to delete while no job uses the table."""
        active_commits = self._live()
        active_dirs = {commit.folder for commit in active_commits}
        candidates = (
            commit
            for commit in self._attempts()
            if active_commits and commit.number <= active_commits[0].number
        )
        return sorted(
            commit.folder for commit in candidates if commit.folder not in active_dirs
        )

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return conform_to_schema(df, self.schema, *extra_cols) if self.schema else df

    def _commit(self, df: DataFrame, operation: str, tag: str) -> None:
        latest = self._latest()
        if latest is None and self._holds_other_data():
            raise FileExistsError(
                f"{self.path} holds other data; name a new or empty folder"
            )
        dir_name = f"commit-{latest.number + 1 if latest else 1:0{_VERSION_DIGITS}d}-{operation}-{tag}-{uuid.uuid4().hex[:12]}"
        if not _COMMIT_FOLDER_PATTERN.fullmatch(dir_name):
            raise ValueError(
                "tags and key names may hold only letters, digits and underscores"
            )
        if not files.exists(self.spark, f"{self.path}/{_NOTICE_FILENAME}"):
            files.write_bytes(
                self.spark, f"{self.path}/{_NOTICE_FILENAME}", _NOTICE_TEXT
            )
        df.write.parquet(f"{self.path}/{dir_name}")
        files.write_bytes(self.spark, f"{self.path}/{dir_name}/{_COMMIT_MARKER}", b"")

    def _holds_other_data(self) -> bool:
        return not all(
            map(
                _COMMIT_FOLDER_PATTERN.fullmatch,
                set(files.list_child_names(self.spark, self.path, "[!_.]*"))
                - {_NOTICE_FILENAME},
            )
        )

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = (
            self.schema
            or self.spark.read.parquet(commits[0].folder).drop(DELETED).schema.toDDL()
        )
        df = self.spark.read.schema(f"{schema}, {DELETED} boolean").parquet(
            *(commit.folder for commit in commits)
        )
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        return df.withColumn(
            "commit", F.substring(relative_path, len("commit-") + 1, _VERSION_DIGITS)
        )

    def _attempts(self) -> Iterator[_Commit]:
        """Yield all commits, including incomplete ones, newest first."""
        matches = filter(
            None,
            map(
                _COMMIT_FOLDER_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.path, "commit*"),
            ),
        )
        for match in sorted(matches, key=lambda match: match[1], reverse=True):
            yield _Commit(f"{self.path}/{match[0]}", int(match[1]), *match.groups()[1:])

    def _finished(self) -> Iterator[_Commit]:
        return (
            commit
            for commit in self._attempts()
            if files.exists(self.spark, f"{commit.folder}/{_COMMIT_MARKER}")
        )

    def _latest(self) -> _Commit | None:
        return next(self._finished(), None)

    def _live(self) -> list[_Commit]:
        """Return completed commits back to and including the latest full snapshot, newest first."""
        active_commits = []
        for commit in self._finished():
            active_commits.append(commit)
            if commit.kind in _SNAPSHOT_OPERATIONS:
                break
        return active_commits
