"""Run a predefined query on a study folder and save its result."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from notesieve.queries import (
    curation,
    evaluation,
    jobs,
    scoring,
    streams,
    text,
    training,
    usage,
)
from notesieve.sources.tables import publish


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`notesieve.queries`, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            text,
            curation,
            scoring,
            training,
            evaluation,
            usage,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def report_job(spark: SparkSession, name: str, study: str, output: str) -> DataFrame:
    """Run the named query on a study folder and write its result, overwriting any previous output."""
    return publish(available_reports()[name](spark, study), output)
