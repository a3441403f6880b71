"""License scan: text blocks that hold nearly all words of a license notice.

An exact set-similarity join between blocks of text and templates:

* The words of all templates are ordered by how many texts hold them, rarest
  first.  A block that holds ``need`` of a template's n words holds one of its
  n - need + 1 rarest (its prefix), so only texts with such a word are looked at,
  and each such word fetches its templates through a join.
* A block with fewer than ``need`` words is left out (length filter), as is one
  in which too few template words stand at or after the shared word in the
  common order (positional filter).
* What remains is compared word by word.

For a template of m words, blocks are windows of 2 * s words that start every
s = ceil(1.25 * m) words, so each passage of up to s words lies whole in one.
Everything is DataFrame functions.

A word is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelab.operators.joins import sized
from drivelab.session import ensure_checkpoint_dir

# The share of a template's different words that a block must hold.  Up to nine words, all are needed.
CONTAINMENT = 0.9

# Names of licenses, and the label of each.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Sentences that stand in the notices of common licenses.
NOTICES = (
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("cc-by-nc-4.0", "CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "CC BY-SA 4.0"),
    ("creative-commons", "This work is licensed under a Creative Commons License"),
    ("gnu", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version."),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
)

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Where ``phrase`` (words with one space between) stands in an array of words.

    A struct of the number of places ``n`` and the first and last of them, words counted from 0; null without a place.
    """
    first, *rest = phrase.split(" ")
    line = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    pieces = F.split(line, f" {first}(?={''.join(f' {w}' for w in rest)} )")

    def spaces(piece: Column) -> Column:
        return F.length(F.regexp_replace(piece, "[^ ]+", ""))

    return F.when(F.contains(line, F.lit(f" {phrase} ")), F.struct(
        (F.size(pieces) - 1).cast("long").alias("n"),
        spaces(F.element_at(pieces, 1)).cast("long").alias("first"),
        (F.size(words) - spaces(F.element_at(pieces, -1))).cast("long").alias("last")))


def notice_table(spark: SparkSession) -> DataFrame:
    """``NOTICES`` as a table of ``label`` and ``text``."""
    rows = [F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in NOTICES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def license_blocks(texts: DataFrame, templates: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """All blocks of ``texts`` that hold the given share of a template's different words.

    ``texts`` has ``key`` and ``words`` (see ``words_of``), ``templates`` has ``label`` and ``text``; templates without
    words are ignored.  Returns key, label, first_word (from 0), n_words (of the block) and containment.  A passage can
    lie in two overlapping blocks; equal keys repeat their blocks.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    named = templates.select("label", words_of(F.col("text")).alias("all")).select(
        "label", F.array_distinct("all").alias("known"), F.ceil(F.size("all") * 1.25).cast("int").alias("span")).where("span > 0")
    vocabulary = named.select(F.explode("known").alias("word")).distinct()
    counts = texts.select(F.explode(F.array_intersect("words", vocabulary.agg(F.collect_set("word")).scalar())).alias("word")
                          ).groupBy("word").count()
    # One row: the words of all templates, rarest first.
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word")))
    order = vocabulary.join(counts, "word", "left").agg(ranked.alias("r")).select(F.col("r.word")).checkpoint()
    index = named.select("label", "span", F.array_intersect(order.scalar(), "known").alias("known")).withColumn(
        "need", F.ceil(F.size("known") * containment).cast("int"))
    prefixes = index.select("*", F.explode(F.expr("slice(known, 1, size(known) - need + 1)")).alias("word"))
    rare = prefixes.agg(F.collect_set("word")).scalar()
    hits = (texts.select("key", "words", F.explode(F.array_intersect("words", rare)).alias("word"))
            .join(prefixes, "word").where("size(words) >= need"))
    starts = F.expr("""array_distinct(flatten(transform(filter(sequence(0, size(words) - 1), i -> words[i] = word),
                                                        i -> array(i div span, greatest(i div span - 1, 0)))))""")
    blocks = (hits.withColumn("window", F.explode(starts)).withColumn("start", F.col("window") * F.col("span"))
              .withColumn("block", F.expr("slice(words, int(start) + 1, 2 * span)")).drop("words")
              .withColumn("present", F.array_intersect(order.scalar(), "block"))
              .where("size(present) - array_position(present, word) + 1 >= need")
              .withColumn("shared", F.array_intersect("known", "present")))
    # Several rare words can lead to one block; the rarest that it shares stands for it.
    return blocks.where("size(shared) >= need AND shared[0] = word").select(
        "key", "label", F.col("start").cast("long").alias("first_word"), F.size("block").cast("long").alias("n_words"),
        (F.size("shared") / F.size("known")).alias("containment"))


def with_licenses(docs: DataFrame, templates: DataFrame | None = None, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with the licenses that each text names or quotes.

    Adds (and replaces) n_words; n_base, first_word and last_word: how often the names in ``PHRASES`` occur, and their
    smallest and largest place (null without any); base_labels: their labels; labels: these and the labels of all
    templates found, as sorted arrays; license_score: 1 for a name, else the highest containment found, else 0.
    A null text counts as empty.  Repeated rows stay repeated.
    """
    made = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "license_score"]
    templates = notice_table(docs.sparkSession) if templates is None else templates
    key = F.md5(F.coalesce(F.col(text_col), F.lit("")))
    words = words_of(F.col(text_col))
    found = license_blocks(docs.select(key.alias("key"), words.alias("words")), templates).groupBy("key").agg(
        F.collect_set("label").alias("quoted"), F.max("containment").alias("containment")).checkpoint()
    rest = [c for c in docs.columns if c not in made]
    # The given columns travel as one struct, so none can clash with those used here.
    named = docs.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("row"), key.alias("key"), words.alias("words")).select(
        "row", "key", F.size("words").cast("long").alias("n_words"),
        F.array(*(phrase_places(F.col("words"), p) for p in PHRASES)).alias("places"))
    labels = F.array(*map(F.lit, PHRASES.values()))
    return named.join(sized(found), "key", "left").select(
        "*", F.expr("aggregate(places, 0L, (n, p) -> n + coalesce(p.n, 0L))").alias("n_base"),
        F.array_sort(F.array_distinct(F.filter(labels, lambda _, i: F.col("places")[i].isNotNull()))).alias("base_labels")
    ).select(
        *(F.col("row")[c].alias(c) for c in rest), "n_words", "n_base", F.array_min("places.first").alias("first_word"),
        F.array_max("places.last").alias("last_word"), "base_labels",
        F.array_sort(F.array_union("base_labels", F.coalesce("quoted", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("license_score"))
