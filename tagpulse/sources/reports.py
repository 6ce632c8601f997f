"""One-row JSON reports (batch digest, comparison)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as JSON, replacing any earlier report at ``path``."""
    report.coalesce(1).write.mode("overwrite").json(path)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON report written by :func:`write_report` (or an indented file)."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)
