"""Delimited text read without losing a value.

Fields are separated by ';', and text is put in double quotes, doubled inside, which may hold
separators and line breaks.  An empty field is NULL, "" is the empty text.  Spark's reader
turns values that it can't read into NULL; here such a row keeps its text as received, with
the reason and the column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE = "received_line"
REFUSED = "refused"
BAD_COLUMN = "bad_column"
UNREADABLE_VALUE = "unreadable_value"
WRONG_LENGTH = "wrong_length"

OPTIONS = {
    "sep": ";", "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": "true", "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": LINE, "columnPruning": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # The reader takes empty text for NULL if that is the null value.  This one is a code
    # point that no text may have.
    "nullValue": "￿", "emptyValue": "",
    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of delimited files with a header, in the columns of `schema`.

    Rows that can't be read faithfully also have `received_line`, their text; `refused`,
    'wrong_length' or 'unreadable_value'; and for the latter `bad_column`, the first such
    column.  These three are NULL for all others."""
    line = T.StructField(LINE, T.StringType())
    rows = spark.read.schema(T.StructType([*schema.fields, line])).options(header="true", **OPTIONS).csv(path)
    # Refused lines are read once more as text only, which fails for a wrong length alone.
    texts = T.StructType([*(T.StructField(f.name, T.StringType()) for f in schema.fields), line])
    rows = rows.withColumn("_texts", F.from_csv(LINE, ", ".join(f"`{f.name}` STRING" for f in texts.fields), OPTIONS))
    wrong_length = F.col(f"_texts.{LINE}").isNotNull()
    unread = [F.when(F.col(f"_texts.{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name)) for f in schema.fields]
    refused = F.when(F.col(LINE).isNotNull(), F.when(wrong_length, WRONG_LENGTH).otherwise(UNREADABLE_VALUE))
    bad_column = F.when(F.col(LINE).isNotNull() & ~wrong_length, F.coalesce(*unread))
    return rows.withColumn(REFUSED, refused).withColumn(BAD_COLUMN, bad_column).drop("_texts")
