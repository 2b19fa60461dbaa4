"""Loading the warehouse from the eight raw text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.plans.loading import load_core
from basketlab.session import run_dir
from basketlab.sources.loaders import holiday_features, product_enriched
from basketlab.sources.store import TableStore
from basketlab.sources.tables import CORE_TABLES, RawTables
from basketlab.sources.text_files import read_text_table


def _contents(table: DataFrame) -> DataFrame:
    """One row: the number of NULLs and of characters in all values of a table."""
    nulls = [F.count_if(F.col(c).isNull()) for c in table.columns]
    texts = [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)]
    chars = [F.coalesce(F.sum(F.char_length(c)), F.lit(0)) for c in texts]
    add = lambda parts: reduce(lambda a, b: a + b, parts, F.lit(0).cast("long"))
    return table.agg(add(nulls).alias("null_values"), add(chars).alias("text_chars"))


def load_text_files(spark: SparkSession, folder: str, published: TableStore) -> DataFrame:
    """Load the text files in ``folder`` and make the result the current tables of ``published``.

    All files are found and their headers read before anything is written. The
    tables go to a store of their own first; ``published`` then changes to all of
    them at once, so readers never see tables of two loads, nor a part of one.

    Returns (table_name, row_count, rejected_count, null_values, text_chars).
    """
    raw = RawTables(**{name: read_text_table(spark, folder, name) for name in CORE_TABLES})
    extra = {
        "product_enriched": (read_text_table(spark, folder, "food_facts"), product_enriched),
        "holiday_features": (read_text_table(spark, folder, "holiday_dates"), holiday_features),
    }
    store = TableStore(spark, run_dir(spark, "text_load"))
    report = load_core(raw, store)
    for table, (source, rules) in extra.items():
        written = store.write(table, rules(source))
        report = report.union(spark.createDataFrame([(table, written, source.count() - written)], report.schema))
    published.publish(store)
    tables = [r.table_name for r in report.select("table_name").collect()]
    contents = reduce(DataFrame.unionByName, [_contents(store.read(t)).withColumn("table_name", F.lit(t)) for t in tables])
    return report.join(F.broadcast(contents), "table_name")  # one row per table
