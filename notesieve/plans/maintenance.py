"""Maintenance jobs for output tables."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from notesieve.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def compact_table(spark: SparkSession, table: str) -> list[str]:
    """Rewrite an output of many commits as one, and list the folders that are no longer needed.

    Run it while no job or stream is writing to the table. It deletes nothing.
    """
    versioned = VersionedTable(spark, table)
    versioned.compact()
    unused = versioned.unused_folders()
    for folder in unused:
        log.info("no longer needed: %s", folder)
    return unused
