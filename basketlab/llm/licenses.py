"""Licence notices in texts, by diagonal voting.

A notice quoted in a text puts the notice's words at text positions that all
have the same distance to their positions in the notice: they lie on one
diagonal. All runs of k words of all texts are joined with the runs of the known
notices, and each match votes for its diagonal. A word left out or put in moves
the rest of a quote to a neighbouring diagonal, so close diagonals are merged. A
span counts if enough of the notice's runs are found in it.

Short phrases such as "mit license" are notices too; for them every word must match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.llm.tables import saved
from basketlab.llm.textbatch import ALNUM, Slice, map_texts, runs, slices, words_of

#: Phrases that name a licence: label and words.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

#: Usual notices of common licences: label and text.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
)

RUN = 4
NEAR = 3
COVERED = 0.6
_FILTER_BITS = 16


@dataclass(frozen=True)
class Runs:
    """Word runs of the notices: hash, notice number, position in it; and each notice's label, runs and size."""

    rows: list[tuple[int, int, int]]
    notices: list[tuple[int, str, bool, int, int]]
    lengths: tuple[int, ...]
    filter: np.ndarray


def notice_runs() -> Runs:
    rows, notices, lengths = [], [], set()
    for number, (label, text) in enumerate(PHRASES + NOTICES):
        hashes = words_of(next(slices(pa.array([text]))), ALNUM).hashes
        length = min(RUN, len(hashes))
        found = runs(hashes, length).view(np.int64).tolist()
        rows += [(h, number, at) for at, h in enumerate(found)]
        notices.append((number, label, number < len(PHRASES), len(found), len(hashes)))
        lengths.add(length)
    known = np.zeros(1 << _FILTER_BITS, np.bool_)
    known[_filter_cells(np.array([r[0] for r in rows], np.int64).view(np.uint64))] = True
    return Runs(rows, notices, tuple(sorted(lengths)), known)


def _filter_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _matches(piece: Slice, known: Runs) -> dict[str, object]:
    """Word count of each text and those of its runs that may be a notice's; the join decides."""
    words = words_of(piece, ALNUM)
    at, value = [], []
    for length in known.lengths:
        hashes = runs(words.hashes, length)
        hit = np.flatnonzero(known.filter[_filter_cells(hashes)])
        row = np.searchsorted(words.first, hit, side="right") - 1
        hit = hit[hit + length <= words.first[row + 1]]  # not across two texts
        at.append(hit)
        value.append(hashes[hit])
    at, value = np.concatenate(at), np.concatenate(value).view(np.int64)
    order = np.argsort(at, kind="stable")
    at, value = at[order], value[order]
    row = np.searchsorted(words.first, at, side="right") - 1
    borders = np.searchsorted(at, words.first).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(at - words.first[row]), pa.array(value)], ["at", "run"])
    return {"n_words": words.counts.astype(np.int64), "found": pa.ListArray.from_arrays(pa.array(borders), found)}


def find_licenses(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``spans``: label, whether it is a phrase, first word, end word, coverage.

    Other columns are passed on. Repeated rows are searched one by one. NULL and
    empty texts have no words and no spans.
    """
    spark, known = docs.sparkSession, notice_runs()
    docs = docs.drop("n_words", "found", "spans", "_row").withColumn("_row", F.monotonically_increasing_id())
    rows = saved(map_texts(docs, lambda piece: _matches(piece, known), "n_words BIGINT, found ARRAY<STRUCT<at: BIGINT, run: BIGINT>>"), "license_runs")
    positions = spark.createDataFrame(known.rows, "run BIGINT, notice INT, place INT")
    notices = spark.createDataFrame(known.notices, "notice INT, label STRING, phrase BOOLEAN, runs INT, words INT")
    votes = (
        rows.where(F.size("found") > 0).select("_row", F.explode("found").alias("f")).select("_row", "f.at", "f.run")
        .join(F.broadcast(positions), "run")  # the notices above, a few hundred rows
        .groupBy("_row", "notice", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count("*").alias("votes"))
        .join(F.broadcast(notices), "notice")
    )
    along = Window.partitionBy("_row", "notice").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along)
    merged = (
        votes.withColumn("_new", (F.col("phrase") | F.coalesce(gap > NEAR, F.lit(True))).cast("int"))
        .withColumn("_group", F.sum("_new").over(along))
        .groupBy("_row", "notice", "_group", "label", "phrase", "runs", "words")
        .agg(F.min("diagonal").alias("first"), F.max("diagonal").alias("last"), F.sum("votes").alias("votes"))
        .withColumn("covered", F.least(F.lit(1.0), F.col("votes") / F.col("runs")))
        .where(F.when(F.col("phrase"), F.col("votes") == F.col("runs")).otherwise(F.col("covered") >= COVERED))
    )
    span = F.struct(
        "label", "phrase", F.greatest(F.lit(0), F.col("first")).alias("first_word"), (F.col("last") + F.col("words")).alias("end_word"), "covered"
    )
    spans = merged.groupBy("_row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return rows.drop("found").join(spans, "_row", "left").withColumn("spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))).drop("_row")


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: places of the licence phrases, and the labels of phrases and notices found."""
    found = find_licenses(docs.select("doc_id", "text"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.withColumn("_base", phrases).select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min(F.transform("_base", lambda s: s["first_word"])).cast("long").alias("first_word"),
        F.array_max(F.transform("_base", lambda s: s["first_word"])).cast("long").alias("last_word"),
        names(F.col("_base")).alias("base_labels"), names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"),
    )
