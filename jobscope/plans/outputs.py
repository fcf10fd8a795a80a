"""Writing the outputs of a job side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_outputs(outputs: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each DataFrame below the new ``folder`` under its name; the written tables."""
    written = {}
    for name, df in outputs.items():
        df.write.parquet(f"{folder}/{name}")
        written[name] = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return written
