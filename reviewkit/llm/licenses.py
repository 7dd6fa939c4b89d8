"""License notices in texts, found by votes on diagonals.

Every rolling word k-gram of the corpus meets the positions where license
templates have it. Matches with the same offset between text and template lie
on one diagonal; neighbouring diagonals belong together when a few words were
added or left out. A span is then read word by word, and counts as a license if it holds
enough of the template and little else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import SYMBOLS, as_long, find_words, hash_words, mix, rows_of, separator_table, text_parts

GRAM = 3
LEAST_COVER = 0.6
NEAR_DIAGONALS = 3
BROADCAST_ROWS = 1_000_000

# Phrases that name a license outright, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening passages of common licenses and notices, and the label of each.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mit", "released under the mit license"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
]


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, where each text's words begin, and rolling k-gram hashes (by first word)."""
    starts, ends = find_words(data, offsets, separator_table(SYMBOLS))
    words = hash_words(data, starts, ends)
    grams = np.zeros(max(0, len(words) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        grams = mix(grams + words[k:k + len(grams)])
    return words, rows_of(starts, offsets), grams


def _text_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = text.encode()
    words, _, grams = _grams(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    return words, grams


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text with its phrase counts, and one per k-gram with its hash."""
    phrases = [_text_grams(phrase)[0] for phrase in PHRASES]
    labels = list(PHRASES.values())
    for batch in batches:
        for part, data, offsets in text_parts(batch):
            words, bounds, grams = _grams(data, offsets)
            count = np.diff(bounds)
            total, found = np.zeros(len(part), np.int64), [set() for _ in range(len(part))]
            first, last = np.full(len(part), np.iinfo(np.int64).max), np.full(len(part), -1)
            for phrase, label in zip(phrases, labels):
                at = np.flatnonzero(words == phrase[0])
                row = np.searchsorted(bounds, at, "right") - 1
                fits = at + len(phrase) <= bounds[row + 1]
                for k in range(1, len(phrase)):
                    fits &= words[np.minimum(at + k, len(words) - 1)] == phrase[k]
                at, row = at[fits], row[fits]
                np.add.at(total, row, 1)
                np.minimum.at(first, row, at - bounds[row])
                np.maximum.at(last, row, at - bounds[row])
                for k in set(row.tolist()):
                    found[k].add(label)
            none = total == 0
            yield pa.RecordBatch.from_arrays(
                [part.column("uid"), part.column("doc_id"), pa.array(count), pa.array(total), pa.array(first, mask=none), pa.array(last, mask=none),
                 pa.array([sorted(x) for x in found], pa.list_(pa.string())), pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.int64())], _SCHEMA.names)
            row = np.repeat(np.arange(len(part)), np.maximum(0, count - GRAM + 1))
            spot = np.arange(len(row)) - np.searchsorted(row, row)
            nothing = pa.nulls(len(row), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("uid").take(pa.array(row)), nothing, nothing, nothing, nothing, nothing, pa.nulls(len(row), pa.list_(pa.string())),
                 pa.array(spot), as_long(grams[bounds[row] + spot])], _SCHEMA.names)


_SCHEMA = pa.schema([*[(name, pa.int64()) for name in ("uid", "doc_id", "n_words", "n_base", "first_word", "last_word")],
                     ("base", pa.list_(pa.string())), ("position", pa.int64()), ("gram", pa.int64())])
_DDL = "uid long, doc_id long, n_words long, n_base long, first_word long, last_word long, base array<string>, position long, gram long"


def template_positions(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Each k-gram of each template: template, label, template_grams, at, gram."""
    rows = []
    for number, (label, text) in enumerate(templates):
        grams = _text_grams(text)[1].view(np.int64).tolist()
        rows += [(number, label, len(grams), at, gram) for at, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "template int, label string, template_grams int, at int, gram long")


def verified_cover(met: Column, template_words: Column) -> Column:
    """How much of a template a span holds as a passage, 0 to 1.

    Goes through the span word by word: every word of the text stands for one
    word of the template at most, in the template's order. Words of the span
    that stand for none count against it, as missing ones do.
    """
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("position"))

    def step(done: Column, gram: Column) -> Column:
        new = F.greatest(F.lit(0).cast("long"), F.least(F.lit(GRAM).cast("long"), gram["at"] + GRAM - done["at"], gram["position"] + GRAM - done["position"]))
        return F.when(new > 0, F.struct((done["words"] + new).alias("words"), (gram["at"] + GRAM).alias("at"), (gram["position"] + GRAM).alias("position"))).otherwise(done)
    words = F.aggregate(met, start, step)["words"]
    length = F.element_at(met, -1)["position"] + GRAM - F.element_at(met, 1)["position"]
    return words / (template_words + F.greatest(length - words, F.lit(0)))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least_cover: float = LEAST_COVER) -> DataFrame:
    """Licenses named or quoted in each text.

    Returns one row per row of ``docs``: doc_id, ``n_words``; ``n_base``,
    ``first_word``, ``last_word`` and ``base`` for places where a license phrase
    stands; ``found``, the labels of templates of which the text has at least
    ``least_cover``; and ``score``, the largest share covered (1 where a phrase
    stands). Null and empty texts have no words and no license.
    """
    positions = template_positions(docs.sparkSession, templates or TEMPLATES)
    if positions.count() <= BROADCAST_ROWS:
        positions = F.broadcast(positions)
    texts = docs.select(F.monotonically_increasing_id().alias("uid"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scanned = texts.mapInArrow(_scan, _DDL)
    met = scanned.join(positions, "gram", "left").where("position is null or template is not null")

    # Votes per diagonal combine before the shuffle; a text's own row rides along with no template.
    own = [F.max(c).alias(c) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word", "base")]
    diagonals = met.groupBy("uid", "template", "label", "template_grams", (F.col("position") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("covered"), *own)
    by_diagonal = Window.partitionBy("uid", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > NEAR_DIAGONALS, F.lit(True)).cast("int")
    spans = diagonals.withColumn("new", apart).withColumn("span", F.sum("new").over(by_diagonal)).groupBy("uid", "template", "label", "template_grams", "span").agg(
        F.array_sort(F.flatten(F.collect_list(F.transform("covered", lambda at: F.struct((at + F.col("diagonal")).alias("position"), at.cast("long").alias("at")))))).alias("met"), *own)
    cover = verified_cover(F.col("met"), F.col("template_grams") + GRAM - 1)
    found = spans.withColumn("cover", F.when(F.col("template").isNotNull(), cover)).groupBy("uid").agg(
        *own, F.sort_array(F.collect_set(F.when(F.col("cover") >= least_cover, F.col("label")))).alias("found"), F.max("cover").alias("cover"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base", "found",
                        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and quoted license texts of every document."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    both = F.sort_array(F.array_union("base", "found"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"), F.array_join(both, ",").alias("labels"), "score")
