"""Reading the raw tables from headed text files: comma-separated, the nutrition export tab-separated.

Values may be quoted and then hold separators, doubled quotes and line breaks. An
empty field is NULL, a quoted empty one is empty text, and white space is kept.
Columns are found by their header, so files may hold more columns, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.schemas import RAW_SCHEMAS

#: Tables without free text have no line breaks in values, so Spark can split their files among tasks.
SPLITTABLE = ("shop_orders", "order_products_prior", "order_products_train")
TAB_SEPARATED = ("food_facts",)

_FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# With a NULL sign that no file holds, empty text isn't taken for NULL. Files of one table must agree in their headers.
_READING = _FORMAT | {"nullValue": "\u0000", "emptyValue": "", "enforceSchema": "false", "mode": "FAILFAST"}


def text_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.{'tsv' if name in TAB_SEPARATED else 'csv'}"


def _separator(name: str) -> str:
    return "\t" if name in TAB_SEPARATED else ","


def _plain(header: str) -> str:
    return header.strip().lower().replace("-", "_")


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` with its declared columns and types, from a text file or a folder of them.

    A missing file or column is an error at once, a value that doesn't fit its
    column's type is one when it is read.
    """
    lines = spark.read.options(**_READING, sep=_separator(name), multiLine=str(name not in SPLITTABLE).lower()).csv(text_path(folder, name))
    headers = {_plain(c): c for c in lines.columns}
    columns = T.StructType.fromDDL(RAW_SCHEMAS[name]).fields
    missing = [f.name for f in columns if _plain(f.name) not in headers]
    if missing:
        raise ValueError(f"{text_path(folder, name)} has no column {', '.join(missing)}")
    return lines.select(*[F.col(f"`{headers[_plain(f.name)]}`").cast(f.dataType).alias(f.name) for f in columns])


def write_text_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a table as a folder of headed text files that ``read_text_table`` reads back unchanged."""
    df.write.options(**_FORMAT, sep=_separator(name)).csv(text_path(folder, name))
