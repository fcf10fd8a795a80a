"""Landed result-page files.

Pages land as JSON documents (one envelope per line) or Parquet; either
way they are read with the explicit nested schema, so a missing
``results`` field or a NULL nested object becomes NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.schemas import RESULT_PAGE_SCHEMA

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
"""Page timestamps keep their microseconds in JSON files."""


def read_result_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed page files of format ``json`` or ``parquet``."""
    reader = spark.read.schema(RESULT_PAGE_SCHEMA)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported page format {fmt!r}")


def write_result_pages(pages: DataFrame, path: str, fmt: str = "json") -> None:
    """Append page envelopes to a landing folder."""
    writer = pages.select(*[f.name for f in RESULT_PAGE_SCHEMA.fields]).write.mode("append")
    if fmt == "json":
        writer.option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported page format {fmt!r}")
