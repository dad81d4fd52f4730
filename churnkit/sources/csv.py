"""Headered CSV exports read with every column as text, named by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Quotes are doubled, so backslashes are plain text; a stated line end leaves others in place.
FORMAT = {
    "header": "true", "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# With line breaks in fields a file is read by one task, so written files are kept this short.
ROWS_PER_FILE = 1_000_000


def read_export_csv(spark: SparkSession, path: str, names: Sequence[str],
                    line_breaks: bool = False) -> DataFrame:
    """Read a headered CSV export; the header row is skipped and columns take ``names``.

    Every column is a nullable string, exactly as exported, so parsing rules apply later and
    nothing is coerced or dropped at read time. The schema is given, so no inference pass runs.
    CSV cannot always tell an empty field from a missing one, so an empty field may read as
    null; both count as a missing value everywhere downstream. ``line_breaks`` says that fields may
    hold line breaks; each file is then read by a single task.
    """
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return (
        spark.read.options(**FORMAT)
        .option("mode", "PERMISSIVE")
        .option("multiLine", line_breaks)
        .schema(schema)
        .csv(path)
    )


def write_export_csv(df: DataFrame, path: str) -> None:
    """Write a text table as a headered CSV export (one folder of part files)."""
    (df.write.options(**FORMAT)
     .option("quoteAll", "true")
     .option("maxRecordsPerFile", ROWS_PER_FILE)
     .mode("errorifexists").csv(path))
