"""CSV snapshots of raw and clean postings.

Files follow the spreadsheet dialect of the original exports: a header,
UTF-8 with a byte-order mark, RFC 4180 quoting (a quote inside a value is
doubled), and values kept byte for byte, leading and trailing spaces
included.  One folder per snapshot; writing a snapshot again replaces it for
every reader here (see ``sources.snapshots``), the others stay.

The byte-order mark is written as the first character of the first header
name, which puts the three mark bytes at the very start of every file;
readers pass a fixed schema, so the header line is skipped and the mark
never reaches a column name or value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.functions.missing import normalise_missing
from jobscope.functions.skills import parse_skill_list, skill_list_literal
from jobscope.schemas import RAW_COLUMNS
from jobscope.sources.snapshots import current_snapshots, replace_snapshots

BOM = "\ufeff"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

RAW_FILE_COLUMNS = ("ingest_seq", *RAW_COLUMNS)
"""Columns inside a raw CSV file; the snapshot id is the folder name."""

CLEAN_FILE_COLUMNS = (*RAW_FILE_COLUMNS, "has_salary_data", "extracted_skills")


def _with_bom(df: DataFrame, columns) -> DataFrame:
    first, *rest = columns
    return df.select(F.col(first).alias(BOM + first), *rest, "snapshot_id")


def _write(df: DataFrame, folder: str) -> None:
    replace_snapshots(df, folder, "csv", {**READ_OPTIONS, **WRITE_OPTIONS})


def rows_per_snapshot(df: DataFrame, name: str = "rows_written") -> DataFrame:
    return df.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias(name))


def write_raw_csv(raw: DataFrame, folder: str) -> DataFrame:
    """Write raw postings as CSV, one folder per snapshot; rows written per snapshot."""
    _write(_with_bom(raw, RAW_FILE_COLUMNS), folder)
    return rows_per_snapshot(raw)


def _raw_file_schema(extra: list[T.StructField] | None = None) -> T.StructType:
    fields = [T.StructField("ingest_seq", T.LongType())]
    for c in RAW_COLUMNS:
        kind = T.DoubleType() if c.startswith("salary_m") else T.StringType()
        fields.append(T.StructField(c, kind))
    fields += extra or []
    fields.append(T.StructField("snapshot_id", T.LongType()))
    return T.StructType(fields)


def read_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw CSV snapshots with a fixed schema; missing tokens become NULL."""
    df = current_snapshots(spark, folder, _raw_file_schema(), "csv", READ_OPTIONS)
    ordered = df.select("ingest_seq", "snapshot_id", *RAW_COLUMNS)
    return normalise_missing(ordered)


def write_clean_csv(clean: DataFrame, folder: str) -> DataFrame:
    """Write clean postings as CSV with the skill list as a list literal.

    Returns ``(ingest_seq, skills_text)``, the literal written for each row.
    """
    encoded = clean.withColumn("extracted_skills", skill_list_literal(F.col("extracted_skills")))
    _write(_with_bom(encoded, CLEAN_FILE_COLUMNS), folder)
    return clean.select("ingest_seq", skill_list_literal(F.col("extracted_skills")).alias("skills_text"))


def read_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read clean CSV snapshots, decoding the skill list literal to an array."""
    schema = _raw_file_schema(
        [
            T.StructField("has_salary_data", T.BooleanType()),
            T.StructField("extracted_skills", T.StringType()),
        ]
    )
    df = current_snapshots(spark, folder, schema, "csv", READ_OPTIONS)
    normal = normalise_missing(df.select("ingest_seq", "snapshot_id", *RAW_COLUMNS, "has_salary_data", "extracted_skills"))
    return normal.withColumn("extracted_skills", parse_skill_list(F.col("extracted_skills")))
