"""Shared job parameters and helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..session import configure, run_dir
from ..sources.tables import Tables

# The reporting clock of the jobs: the end of the loaded reading period. Every job takes
# it (and its periods) as parameters; these are the defaults.
AS_OF = "2026-05-01 00:00:00"
MONTH_START, MONTH_END = "2026-04-01", "2026-04-30"


def tables(spark: SparkSession, root: str, zone_id: int | None = None) -> Tables:
    """The tables under ``root``, of one zone if ``zone_id`` is given."""
    configure(spark)
    return Tables(spark, root).in_zone(zone_id)


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for what one run of a job writes; Spark creates it."""
    return run_dir(spark, job)
