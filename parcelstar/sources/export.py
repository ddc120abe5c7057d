"""CSV export of reports for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _plain_number(c: str):
    """A floating column as plain decimal text (no exponent), trailing zeros removed."""
    text = F.col(c).cast("decimal(38,10)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV with a header line; return the number of data lines.

    NULL becomes an empty field, dates are ``yyyy-MM-dd``, floating numbers
    are written as plain decimals, and text keeps its leading and trailing
    spaces (the CSV writer trims them by default, which would merge distinct
    ids). Quotes inside text are doubled. The frame is written by its own tasks in parallel, so the folder
    holds one part file per task.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(_plain_number(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    (df.select(*cols).write.mode("errorifexists")
       .option("header", True).option("nullValue", "").option("dateFormat", "yyyy-MM-dd").option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    spark = df.sparkSession
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()
