"""License detection by n-gram matching and diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to the n-grams of the license templates. Each hit votes for a
diagonal: its document position minus its template position. All hits of an exact match share one diagonal.
Insertions and deletions shift later hits to a nearby diagonal, so neighbouring diagonals are merged into one span,
which is kept if it covers enough of the template's words.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.corpus import (
    NORMALIZED_WORD_PATTERN,
    ascii_lower,
    key_documents,
    words,
)
from tillwise.operators.frames import literal_table
from tillwise.sources.scratch import materialize

GRAM_WORDS = 3
# Maximum gap between neighbouring diagonals in the same span.
MAX_DRIFT = 4
# Limit the total size of the templates because they are broadcast.
MAX_TEMPLATE_WORDS = 1_000_000


@dataclass(frozen=True)
class LicenseTemplate:
    """A license name or notice. ``min_score`` is the fraction of words that must match; 1 requires an exact match."""

    label: str
    text: str
    min_score: float = 1.0


BASE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Common names of public licenses, and the opening words of their standard notices.
TEMPLATES = (
    *BASE_TEMPLATES,
    LicenseTemplate("agpl-3", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mpl-2", "Mozilla Public License, v. 2.0"),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        0.8,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.7,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.7,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.8,
    ),
)


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per word, with ``n_words, position, gram, hash`` and the other input columns.

    A text with no words still produces one row. Incomplete n-grams at the end of a text have a null hash.
    """
    other_cols = texts.drop("text").columns
    field_names = [f"word_{offset}" for offset in range(GRAM_WORDS)]
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(name)
        for offset, name in enumerate(field_names)
    )
    ngram_cols = [F.col(f"gram.{name}") for name in field_names]
    return (
        texts.select(
            *other_cols,
            words(ascii_lower("text"), NORMALIZED_WORD_PATTERN).alias("words"),
        )
        .withColumn("n_words", F.size("words"))
        .select(
            *other_cols,
            "n_words",
            F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "gram"),
        )
        .withColumn("hash", F.when(ngram_cols[-1].isNotNull(), F.xxhash64(*ngram_cols)))
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    word_counts = [
        len(re.findall(NORMALIZED_WORD_PATTERN, template.text.lower()))
        for template in templates
    ]
    if (
        min(word_counts, default=0) < GRAM_WORDS
        or sum(word_counts) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Templates need {GRAM_WORDS} words each, and may have {MAX_TEMPLATE_WORDS} in all."
        )
    rows = (
        (index, template.label, template.min_score, template.text)
        for index, template in enumerate(templates)
    )
    ngrams = _explode_ngrams(
        literal_table(
            spark, rows, "template int, label string, min_score double, text string"
        )
    )
    return ngrams.withColumnsRenamed(
        {name: f"template_{name}" for name in ("n_words", "position", "gram")}
    )


def _find_match_spans(hits: DataFrame) -> DataFrame:
    """Return ``doc, match`` for each exact template match and each fuzzy match that reaches ``min_score``."""
    group_cols = ["doc", "template", "label", "min_score", "template_n_words"]
    diagonals = (
        hits.filter(F.col("gram") == F.col("template_gram"))
        .groupBy(
            *group_cols,
            (F.col("position") - F.col("template_position")).alias("diagonal"),
        )
        .agg(
            F.collect_set("template_position").alias("votes"),
            F.min("position").alias("start"),
            (F.max("position") + GRAM_WORDS).alias("end"),
        )
        .withColumn(
            "exact", F.size("votes") == F.col("template_n_words") - (GRAM_WORDS - 1)
        )
    )
    window = Window.partitionBy("doc", "template", "exact").orderBy("diagonal")
    exceeds_max_drift = F.col("diagonal") - F.lag("diagonal").over(window) > MAX_DRIFT
    votes = F.flatten(F.collect_set("votes"))
    covered_words = F.array_distinct(
        F.flatten(
            F.transform(votes, lambda pos: F.sequence(pos, pos + (GRAM_WORDS - 1)))
        )
    )
    return (
        diagonals.withColumn("opens", F.col("exact") | exceeds_max_drift)
        .withColumn("band", F.count_if("opens").over(window))
        .groupBy(*group_cols, "exact", "band")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
            (F.size(covered_words) / F.col("template_n_words")).alias("score"),
        )
        .filter(
            F.col("exact")
            | (F.col("min_score") < 1) & (F.col("score") >= F.col("min_score"))
        )
        .select(
            "doc",
            F.struct("start", "end", "template", "label", "score", "exact").alias(
                "match"
            ),
        )
    )


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_words`` and its license ``matches`` sorted by position.

    Each match has ``start`` and exclusive ``end`` word offsets, its ``template`` index into ``templates``, a
    ``label``, a ``score`` (the fraction of the template's words matched) and an ``exact`` flag. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Null or empty text has no words or matches, and long text is scanned in full. Templates that tie on a span are
    all reported. Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no
    rows.
    """
    is_last_word = F.coalesce(F.col("position") + 1, F.lit(0)) == F.col("n_words")
    template_ngrams = F.broadcast(
        _build_template_ngrams(documents.sparkSession, templates)
    )
    joined = _explode_ngrams(key_documents(documents)).join(
        template_ngrams, "hash", "left"
    )
    # The last word never matches, so keep it as a per-document sentinel row to avoid splitting the texts twice.
    hits = materialize(joined.filter(F.col("template").isNotNull() | is_last_word))
    matches = (
        _find_match_spans(hits)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )
    return (
        hits.filter(is_last_word)
        .join(matches, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("n_words").cast("long"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def license_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels from an array of matches."""
    return F.array_sort(F.array_distinct(matches["label"]))
