"""Find licence statements in documents by voting on diagonals.

Phrases and notices are templates.  Every run of three words of a document is
joined to the places where it stands in a template; hits of one copy lie on one
diagonal (place in the document less place in the template), and an inserted or
missing word moves the rest to a neighbouring one.  Votes are counted per
diagonal and neighbouring diagonals merged into spans.  A short template must
stand word for word, on one diagonal; of a long one a span must hold enough
different places, one after the other as in the template.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.llm.textblocks import LETTERS_AND_DIGITS, LOWER, blocks, shingle_hashes, span_hashes, utf8, word_bounds

RUN = 3

#: Short statements that must stand word for word, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual wordings of notices, with their labels.
NOTICES = {
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution sharealike": "cc-by-sa",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
}

#: Notices of this many runs or more may differ a little from the template.
LONG_NOTICE = 12
LONG_NOTICE_SHARE = 0.6

#: Diagonals this close are one copy with words put in or left out.
DRIFT = 3


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of words, the runs' n + 1 offsets, and the words of each text."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, words = word_bounds(data, offsets, LETTERS_AND_DIGITS)
    hashes, run_offsets = shingle_hashes(span_hashes(data, starts, ends), words, RUN)
    return hashes.view(np.int64), run_offsets, np.diff(words)


def _positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of words, and one at place -1 with the number of words of the document."""
    for block in blocks(batches):
        hashes, offsets, words = _runs(block.column("text"))
        owner = np.repeat(np.arange(block.num_rows), np.diff(offsets))
        rows = block.column("row").to_numpy()
        place = np.arange(len(owner)) - offsets[owner]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([rows[owner], rows])),
                pa.array(np.concatenate([hashes, words])),
                pa.array(np.concatenate([place, np.full(len(rows), -1)])),
            ],
            ["row", "run", "word"],
        )


@F.arrow_udf(LongType())
def _in_order(diagonals: pa.Array) -> pa.Array:
    """Most places of a template that follow each other in a text as they do in the template.

    Each diagonal comes with the bits of the template's places that stand on it.
    """
    out = []
    for span in diagonals.to_pylist():
        hits = [(d["diagonal"] + at, -at) for d in span or () for at in range(d["places"].bit_length()) if d["places"] >> at & 1]
        chain: list[int] = []
        for _, place in sorted(hits):
            end = bisect_left(chain, -place)
            chain[end : end + 1] = [-place]
        out.append(len(chain))
    return pa.array(out, pa.int64())


def _templates(spark: SparkSession) -> DataFrame:
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        hashes, _, _ = _runs(pa.array([text]))
        share = LONG_NOTICE_SHARE if len(hashes) >= LONG_NOTICE else 1.0
        rows += [(number, label, number < len(PHRASES), len(hashes), share, i, h) for i, h in enumerate(hashes.tolist())]
    return spark.createDataFrame(rows, "template int, label string, base boolean, runs int, least double, at int, template_run long")


def license_statements(docs: DataFrame) -> DataFrame:
    """Licence labels of every document.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns a row
    per input row: ``doc_id``, ``n_words``, ``n_base`` (places where one of
    ``PHRASES`` stands word for word), ``first_word`` and ``last_word`` (the
    smallest and largest of them, null if none), ``base_labels`` and ``labels``
    (with those of ``NOTICES``; distinct, sorted, joined by commas) and
    ``score`` (largest share of a template that a counted span holds, else 0).

    A null or empty text has no words and no labels.  Repeated rows and null
    ids are kept, each with its own result.
    """
    marked = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    places = marked.select("row", "text").mapInArrow(_positions, "row long, run long, word long")
    sizes = F.when(F.col("word") == -1, F.col("run"))
    # The templates are the constants above, a few hundred rows whatever the corpus.
    templates = F.broadcast(_templates(docs.sparkSession))
    hits = places.join(templates, (F.col("run") == F.col("template_run")) & (F.col("word") >= 0), "left").where(
        F.col("template").isNotNull() | (F.col("word") == -1)
    )
    votes = hits.groupBy("row", "template", (F.col("word") - F.col("at")).alias("diagonal")).agg(
        F.max(sizes).alias("n_words"), F.count("template").alias("votes"), F.expr("bit_or(shiftleft(1L, at))").alias("places"),
        F.min("word").alias("low"), F.max("word").alias("high"),
        F.first("label").alias("label"), F.first("base").alias("base"), F.first("runs").alias("runs"), F.first("least").alias("least"),
    )
    line = Window.partitionBy("row", "template").orderBy("low", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(line)) > DRIFT) | (
        F.col("low") > F.lag("high").over(line) + RUN + DRIFT
    )
    spans = (
        votes.withColumn("span", F.sum(F.when(F.coalesce(apart, F.lit(False)), 1).otherwise(0)).over(line))
        .groupBy("row", "template", "span")
        .agg(
            F.max("n_words").alias("n_words"), F.first("label").alias("label"), F.first("base").alias("base"),
            F.first("runs").alias("runs"), F.first("least").alias("least"), F.max("votes").alias("votes"),
            F.bit_count(F.bit_or("places")).alias("places"),
            F.collect_list(F.when(F.col("least") < 1, F.struct("diagonal", "places"))).alias("diagonals"),
            F.count_if(F.col("base") & (F.col("votes") == F.col("runs"))).alias("exact"),
            F.min(F.when(F.col("base") & (F.col("votes") == F.col("runs")), F.col("diagonal"))).alias("first"),
            F.max(F.when(F.col("base") & (F.col("votes") == F.col("runs")), F.col("diagonal"))).alias("last"),
        )
    )
    enough = F.col("places") >= F.col("runs") * F.col("least")
    held = F.when(F.col("least") < 1, _in_order(F.when(enough, F.col("diagonals")))).otherwise(F.col("votes"))
    spans = spans.withColumn("share", held / F.col("runs"))
    is_base = F.col("base") & (F.col("exact") > 0)
    counts = is_base | (~F.col("base") & (F.col("share") >= F.col("least")))
    found = spans.groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.sum("exact").alias("n_base"),
        F.min("first").alias("first_word"), F.max("last").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(is_base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(counts, F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max(F.when(counts, F.col("share"))), F.lit(0.0)).alias("score"),
    )
    return marked.select("row", "doc_id").join(found, "row").drop("row")


def document_license_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels of all documents."""
    return license_statements(spark.read.parquet(f"{tables}/documents.parquet"))
