"""Writing results for people and other tools: headed CSV and JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.functions.numeric import number_text

_CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# NULL is written as nothing and empty text as "". Read with a NULL sign that no file holds, they stay apart.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"nullValue": "\u0000", "emptyValue": ""}


def numeric_text_columns(df: DataFrame) -> dict[str, str]:
    """For each text column whose non-NULL values all parse as numbers, the type to give it.

    One aggregate pass counts, per text column, the values that do not parse
    as a whole number and as a number; the result is one row.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return {}
    aggs = []
    for c in text_cols:
        v = F.trim(F.col(c))
        aggs.append(F.count_if(F.col(c).isNotNull() & v.try_cast("long").isNull()).alias(f"{c}\u0000long"))
        aggs.append(F.count_if(F.col(c).isNotNull() & number_text(F.col(c)).isNull()).alias(f"{c}\u0000double"))
        aggs.append(F.count(c).alias(f"{c}\u0000n"))
    counts = df.agg(*aggs).first().asDict()
    out = {}
    for c in text_cols:
        if counts[f"{c}\u0000n"] == 0:
            continue
        if counts[f"{c}\u0000long"] == 0:
            out[c] = "long"
        elif counts[f"{c}\u0000double"] == 0:
            out[c] = "double"
    return out


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as one headed CSV file in folder ``path`` and return the file read back.

    Text columns that hold only numbers are written and read back as numbers.
    A result export is one file, written by one task: it is meant for capped
    query results, not for whole tables.
    """
    casts = numeric_text_columns(df)
    typed = df.select(*[
        F.trim(F.col(c)).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns
    ])
    typed.coalesce(1).write.options(**_CSV_OPTIONS).mode("errorifexists").csv(path)
    return read_csv(df.sparkSession, path, typed.schema)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**_CSV_READ_OPTIONS).schema(schema).csv(path)


def export_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines and read it back with the same schema."""
    df.write.mode("errorifexists").option("ignoreNullFields", "true").json(path)
    return read_json_lines(df.sparkSession, path, df.schema)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
