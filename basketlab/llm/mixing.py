"""Mixing sources to target weights.

Every source gets a share of the mix by weight. A source that would have to
repeat its text more than ``most_repeats`` times stops there, and the others
take over what it leaves, again by weight. A document's rate is its source's
target over its source's size: it enters the mix ``floor(rate)`` times, and
once more with a probability equal to the rate's fraction.

These extra copies are drawn so that a source meets its target even when a few
long documents hold much of its text. Documents of a source are dealt into
cells by hash, ordered by size within a cell, and the draws of a cell follow one
hash-seeded random start: every document is drawn with exactly the wanted
probability, and documents of like size take turns. Cells hold about
``CELL_ROWS`` rows, so no task ever holds a whole source, and only ids and sizes
decide, so the draw is the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.llm.tables import any_columns, saved

CELL_ROWS = 2000
WEIGHTS = (3.0, 1.0, 2.0)
_UNIT = float(1 << 40)


def word_count(text: Column) -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """One row per source: its rows, size and target words.

    ``sizes`` has ``source`` and ``size``. Sources ordered by code point, NULL
    last, weigh 3, 1, 2 and so on in turn; together they get ``share`` times all
    words. The windows here see one row per source, not documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_ratio", "place")
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    totals = (
        sizes.groupBy("source").agg(F.count("*").alias("source_rows"), F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(weights, (F.col("place") % len(WEIGHTS) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(most_repeats))
        .withColumn("limit_ratio", F.col("most") / F.col("weight"))
    )
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    # Words per unit of weight if all sources with a lower limit ratio stop at their limits.
    level = (F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        totals.withColumn("level", level)
        .withColumn("common_level", F.min_by("level", F.when(F.col("limit_ratio") > F.col("level"), F.struct("limit_ratio", "place"))).over(everywhere))
        .select(
            F.col("source").alias("target_source"), "source_rows", "source_size",
            F.least(F.col("most"), F.coalesce(F.col("common_level") * F.col("weight"), F.col("most"))).alias("target"),
        )
    )


def with_copies(rows: DataFrame, share: float = 1.5, most_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    ``rows`` has ``doc_id``, ``source`` and ``size`` in words; all of its rows and
    columns stay. A NULL source is a source of its own. Repeated rows are drawn one by
    one. An empty table gives an empty table.
    """
    targets = saved(source_targets(rows.select("source", "size"), share, most_repeats), "mix_targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    cells = F.ceil(F.col("source_rows") / F.lit(CELL_ROWS))
    cell = Window.partitionBy("source", "_cell").orderBy(F.col("size").desc(), F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    start = F.pmod(F.xxhash64("source", "_cell", F.lit(seed)), F.lit(1 << 40)) / F.lit(_UNIT)
    place = F.row_number().over(cell)
    part = F.col("_rate") - F.floor("_rate")
    drawn = F.floor(place * part + start) - F.floor((place - 1) * part + start)
    return (
        rows.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .withColumn("_rate", rate)
        .withColumn("_cell", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), cells))
        .withColumn("copies", (F.floor("_rate") + drawn).cast("int"))
        .drop("target_source", "source_rows", "_rate", "_cell")
    )


@any_columns
def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``with_copies`` says, with all its columns.

    NULL and empty texts have size 0; they enter the mix like others of their source.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")
    rows = with_copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), whole), **options)
    return rows.where("copies > 0").select("_doc", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    return with_copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
