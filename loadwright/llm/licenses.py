"""License phrases and notices in texts, found by voting on diagonals.

Every pair of neighbouring words of a text is joined to the places where a
license template has the same pair. A hit at text position i and template
position j votes for the diagonal i - j, the place where the template would
begin. Added and missing words move the rest of a notice to a neighbouring diagonal,
so each diagonal is judged together with those that follow it closely. Where enough
different pairs of the template have voted, the place is verified: only pairs that
stand in the template's order count. The same rule holds for a template that must stand
word for word, with a single diagonal and all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadwright.llm.storage import broadcast_if_small, stored
from loadwright.llm.words import word_array

#: Phrases that name a license, with its label.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Sentences of common license notices, with their labels.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache"),
    ("unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("you should have received a copy of the gnu general public license along with this program if not see", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("may be used to endorse or promote products derived from this software without specific prior written permission", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this program and the accompanying materials are made available under the terms of the eclipse public license", "epl"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("in no event will the authors be held liable for any damages arising from the use of this software", "zlib"),
    ("this work is licensed under a creative commons attribution", "cc"),
)
#: Bits of the numbers that say which pairs of a template voted for a diagonal.
MASK_BITS = 64


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``template`` (words), ``label`` and ``exact``."""
    rows = [(t, l, True) for t, l in PHRASES] + [(t, l, False) for t, l in NOTICES]
    return spark.createDataFrame(rows, "template string, label string, exact boolean")


def _hits(parts: Column) -> Column:
    """The template and text positions behind the votes of some diagonals, in the order
    of the template; of one template position, the last text position comes first."""

    def of(part: Column) -> Column:
        voted = F.filter(F.sequence(F.lit(0), F.lit(MASK_BITS - 1)), lambda bit: F.getbit(part["mask"], bit) == 1)
        place = lambda bit: part["chunk"] * MASK_BITS + bit
        return F.transform(voted, lambda bit: F.struct(place(bit).alias("template_at"), (-part["diagonal"] - place(bit)).alias("back")))

    return F.array_sort(F.flatten(F.transform(parts, of)))


def _in_order(hits: Column) -> Column:
    """How many hits stand in the same order in text and template: the length of the
    longest rising run of text positions. The state holds, for each length, the
    smallest text position that ends such a run."""

    def longer(ends: Column, hit: Column) -> Column:
        at = -hit["back"]
        shorter = F.filter(ends, lambda end: end < at)
        return F.concat(shorter, F.array(at), F.slice(ends, F.size(shorter) + 2, F.size(ends)))

    return F.size(F.aggregate(hits, F.array().cast("array<int>"), longer))


def license_spans(
    docs: DataFrame, templates: DataFrame, *, min_share: float = 0.7, max_shift: int = 8, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """Places where a license template occurs in a text.

    Returns doc_id, ``text_hash``, template, label, exact, ``first_word`` and
    ``last_word`` (words counted from 0) and ``share``, the part of the template's
    word pairs that the span has in the template's order. Exact templates need all of
    them on one diagonal; others at least ``min_share`` on diagonals at most ``max_shift``
    apart, or about half the template's length where that is less. Of places closer than that, the best is
    returned, the first of equals. Templates need two words or more. Repeated documents give their
    spans once, and texts that differ are kept apart even under one doc_id. NULL texts
    have no words.
    """
    pair = lambda w: F.arrays_zip(w.alias("a"), F.slice(w, 2, F.greatest(F.size(w), F.lit(1))).alias("b"))
    zipped = lambda df: df.select("*", F.posexplode(pair(F.col("words")))).where("col.b IS NOT NULL")

    pairs = F.size("words") - 1
    known = templates.select("template", "label", "exact", word_array(F.col("template")).alias("words")).distinct().where(pairs > 0)
    known = stored(known.select(
        "*", F.xxhash64("template", "label", "exact").alias("template_id"), pairs.alias("pairs"),
        F.when(F.col("exact"), pairs).otherwise(F.ceil(pairs * min_share)).cast("int").alias("needed"),
        # diagonals are numbered in these steps, so that one window of max_shift suits every template
        F.when(F.col("exact"), max_shift + 1).otherwise(F.greatest(F.lit(1), F.ceil(2 * max_shift / pairs))).cast("int").alias("step"),
    ), "license-templates")
    known_pairs = zipped(known).select(
        "template_id", F.col("pos").alias("template_at"), F.col("col.a").alias("a"), F.col("col.b").alias("b"),
        F.xxhash64("col.a", "col.b").alias("pair_hash"), F.floor(F.col("pos") / MASK_BITS).cast("int").alias("chunk"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % MASK_BITS).alias("bit"),
    )
    known_pairs = broadcast_if_small(stored(known_pairs, "license-pairs"), max_broadcast_pairs)

    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_array(F.col("text")).alias("words"))
    text_pairs = zipped(words).select(
        "doc_id", "text_hash", F.col("pos").alias("text_at"), F.col("col.a").alias("x"), F.col("col.b").alias("y"),
        F.xxhash64("col.a", "col.b").alias("pair_hash"),
    )
    hits = text_pairs.join(known_pairs, "pair_hash").where("a = x AND b = y")
    group = ["doc_id", "text_hash", "template_id"]
    diagonals = hits.groupBy(*group, (F.col("text_at") - F.col("template_at")).alias("diagonal"), "chunk").agg(F.bit_or("bit").alias("mask"))
    diagonals = diagonals.join(known.drop("words"), "template_id").withColumn("at", F.col("diagonal") * F.col("step"))

    order = Window.partitionBy(*group).orderBy("at")
    following, preceding, around = (order.rangeBetween(*ends) for ends in ((0, max_shift), (-max_shift, 0), (-max_shift, max_shift)))
    begins = F.sum(F.bit_count("mask")).over(following) >= F.col("needed")
    near = diagonals.withColumn("begins", begins).withColumn("counts", F.max("begins").over(preceding)).where("counts")
    parts = F.collect_list(F.struct("diagonal", "chunk", "mask")).over(following)
    places = near.withColumn("parts", parts).where("begins").withColumn("hits", _hits(F.col("parts")))
    places = places.withColumn("share", _in_order(F.col("hits")) / F.col("pairs")).where(F.col("share") * F.col("pairs") >= F.col("needed"))
    rank = F.struct("share", -F.col("at"), -F.col("chunk"))
    best = places.withColumn("rank", rank).withColumn("best", F.max("rank").over(around)).where("rank = best")
    text_at = F.transform("hits", lambda hit: -hit["back"])
    return best.select(
        "doc_id", "text_hash", "template", "label", "exact", F.array_min(text_at).alias("first_word"), (F.array_max(text_at) + 1).alias("last_word"), "share"
    )


def label_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """License labels of every document.

    Returns one row for each input row: doc_id, ``n_words``, ``n_base`` (places of
    exact templates), ``first_word`` and ``last_word`` (their smallest and largest
    first word, NULL without any), ``base_labels`` and ``labels`` (sorted, joined by
    commas, '' without any) and ``score``, the best share of a template.
    """
    places = license_spans(docs, templates)
    is_exact = F.col("exact")
    join = lambda labels: F.array_join(F.array_sort(labels), ",")
    summary = stored(places.groupBy("doc_id", "text_hash").agg(
        F.count_if(is_exact).alias("n_base"),
        F.min(F.when(is_exact, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(is_exact, F.col("first_word"))).cast("long").alias("last_word"),
        join(F.collect_set(F.when(is_exact, F.col("label")))).alias("base_labels"),
        join(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"),
    ), "license-labels")
    counted = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.size(word_array(F.col("text"))).cast("long").alias("n_words")
    )
    same = counted["doc_id"].eqNullSafe(summary["doc_id"]) & (counted["text_hash"] == summary["text_hash"])
    return counted.join(summary, same, "left").select(
        counted["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
