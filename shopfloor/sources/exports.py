"""Exports for downstream tools: a Parquet warehouse copy and a quality-alert CSV.

Both overwrite their target folder, so running an export again replaces the
previous copy instead of adding to it. Readers get back exactly the rows that
were written: timestamps keep their microseconds and null stays distinct from
the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.schema import READING_COLUMNS, READING_SCHEMA

# CSV options that make a write / read-back round trip exact: microsecond
# timestamps with their zone, no trimming, null as an empty field and the empty
# string as a quoted "".
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escapeQuotes": "true",
    "quoteAll": "false",
}

# On read, an unquoted empty field is the null marker while a quoted "" stays
# an empty string; a marker that cannot occur in text keeps the two apart.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def export_parquet(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with an unpartitioned Parquet copy of ``frame``."""
    frame.write.mode("overwrite").parquet(path)


def export_csv(frame: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with ``frame`` as CSV with a header.

    With ``single_file`` the rows are gathered into one partition only after
    all filtering has run in parallel, so just the writing is single-task.
    """
    out = frame.repartition(1) if single_file else frame
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back a CSV written by ``export_csv`` under the reading schema."""
    return (
        spark.read.schema(READING_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
        .select(*READING_COLUMNS)
    )
