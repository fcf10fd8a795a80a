"""Missing-value normalisation.

Raw postings come from spreadsheet-style exports, where a missing value is
written as one of the tokens below; salaries may be NaN.  All of them
become SQL NULL before any key is compared, so NULL is the only missing
value downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.schemas import RAW_TEXT_COLUMNS, SALARY_COLUMNS

# Text read as missing: the default NA tokens of pandas' CSV reader, which
# produced the snapshots this package must reproduce.  Compared exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(c: Column) -> Column:
    """NULL where the text equals a missing token, else the text unchanged."""
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: Column) -> Column:
    """NULL where a double is NaN; Spark keeps NaN distinct from NULL."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def normalise_missing(df: DataFrame) -> DataFrame:
    """Replace missing tokens and NaN salaries by NULL, keeping column order."""
    exprs = []
    for name in df.columns:
        if name in RAW_TEXT_COLUMNS:
            exprs.append(null_if_missing(F.col(name)).alias(name))
        elif name in SALARY_COLUMNS:
            exprs.append(nan_to_null(F.col(name)).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)
