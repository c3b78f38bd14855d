"""Licence notices in documents: fixed phrases, and an exact set-similarity join with notice templates.

A text matches a template when a run of its words, twice as long as the longest template, contains at least
``CONTAINMENT`` of the template's distinct words; notices may be wrapped over lines. Texts are cut into
overlapping blocks so that every run lies in one. The join orders words by how many texts hold them, rarest
first. A matching block must hold one of a template's first few words in that order (prefix filter), must have
enough words (length filter), and the places of the shared word in both must leave room for enough others
(positional filter). The runs of the blocks that are left are then compared one by one. Licences of one family
differ in a word or two, so a run must also hold the words that a template cannot do without.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import row_key
from admitflow.llm.text_statistics import let

CONTAINMENT = 0.8
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of widely used licence notices.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

# What a run of words must hold to be the notice and not that of a related licence.
ESSENTIAL = {
    "apache": r"\bapache license\b",
    "cc-by": r"\bcommons attribution( [0-9]+ [0-9]+)?( international| unported)?( public)? licen[cs]e\b",
    "cc-by-nc": r"\bcc by nc\b(?! (sa|nd)\b)",
    "cc-by-sa": r"\battribution share ?alike\b",
    "gpl": r"\bgnu general public license\b",
    "gpl-3": r"\bgeneral public license (version |v ?)3\b",
    "mpl": r"\bmozilla public license\b",
    "unlicense": r"\bpublic domain\b",
}


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def _phrase_places(words: Column) -> Column:
    """An array of structs: each phrase's label and the places where it starts."""
    return F.array(
        *[F.struct(F.lit(label).alias("label"), _places(words, phrase.split()).alias("at")) for phrase, label in PHRASES.items()]
    )


def _places(words: Column, parts: list[str]) -> Column:
    def start(word: Column, i: Column) -> Column:
        held = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            held = held & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return F.when(held, i.cast("long"))

    return F.when(F.array_contains(words, parts[0]), F.array_compact(F.transform(words, start))).otherwise(
        F.array().cast("array<bigint>")
    )


def template_matches(
    docs: DataFrame, templates: list[tuple[str, str]], essential: dict[str, str], containment: float, text_col: str
) -> DataFrame:
    """Each row key with the templates' labels found in its runs of words and the highest containment."""
    texts = docs.select("row", _words(F.col(text_col)).alias("words"))
    run = 2 * max(len(text.split()) for _, text in templates)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - run, F.lit(0)) + 1, F.lit(run))
    blocks = texts.select("row", F.explode(F.transform(starts, lambda i: F.slice("words", i, 2 * run - 1))).alias("words"))
    sets = [(label, set(text.split())) for label, text in templates]
    known = sorted(set().union(*[words for _, words in sets]))
    counts = texts.select(F.explode(F.array_intersect("words", F.lit(known))).alias("word")).groupBy("word").count().collect()
    count = {r["word"]: r["count"] for r in counts}
    order = sorted(known, key=lambda w: (count.get(w, 0), w))
    ordered = [(label, sorted(words, key=order.index)) for label, words in sets]
    prefixes = [
        F.struct(
            F.lit(words[i]).alias("word"), F.lit(i).alias("place"), F.lit(label).alias("label"), F.lit(words).alias("template"),
            F.lit(ceil(containment * len(words) - 1e-9)).alias("needed"), F.lit(essential.get(label, "")).alias("essential"),
        )
        for label, words in ordered
        for i in range(len(words) - ceil(containment * len(words) - 1e-9) + 1)
    ]
    index = docs.sparkSession.range(1).select(F.explode(F.array(*prefixes)).alias("p")).select("p.*")
    first = sorted({words[i] for _, words in ordered for i in range(len(words) - ceil(containment * len(words) - 1e-9) + 1)})
    # The templates' words in a block, rarest first: no other word can add to the overlap.
    held = F.filter(F.lit(order), lambda word: F.array_contains("words", word))
    candidates = (
        blocks.where(F.arrays_overlap("words", F.lit(first))).select("row", "words", held.alias("held"))
        .select("row", "words", "held", F.posexplode("held").alias("at", "word"))
        .join(F.broadcast(index), "word")
        .where(F.size("held") >= F.col("needed"))
        .where(
            F.least("at", "place") + F.least(F.size("held") - F.col("at"), F.size("template") - F.col("place"))
            >= F.col("needed")
        )
    )
    near = candidates.where(F.size(F.array_intersect("held", "template")) >= F.col("needed"))
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - run, F.lit(0)) + 1),
        lambda i: F.when(
            F.regexp_like(F.array_join(F.slice("words", i, run), " "), F.col("essential")),
            F.size(F.array_intersect("template", F.slice("words", i, run))),
        ),
    )
    return (
        near.withColumn("shared", F.array_max(runs)).where(F.col("shared") >= F.col("needed"))
        .groupBy("row")
        .agg(F.collect_set("label").alias("found"), F.max(F.col("shared") / F.size("template")).alias("containment"))
    )


def find_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, containment: float = CONTAINMENT,
    essential: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Per row the id, word count, places and labels of licence phrases, and labels of matching templates.

    Words are runs of letters and digits with A-Z lower-cased. ``n_base`` counts the phrases' places,
    ``first_word`` and ``last_word`` are the smallest and largest (null without any). ``labels`` also has
    the templates found, also across lines, where the label's pattern in ``essential`` holds too; ``score`` is the highest share of a notice found, 1 for a whole phrase.
    Null and empty texts have no words and no labels; repeated rows get the same result each; an empty
    table gives an empty result; other columns are not read.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    found = template_matches(texts, templates or TEMPLATES, ESSENTIAL if essential is None else essential, containment, "text")
    counted = let(
        _words(F.col("text")),
        lambda words: F.struct(F.size(words).cast("long").alias("n"), _phrase_places(words).alias("phrases")),
    )
    places = F.flatten("c.phrases.at")
    base = F.transform(F.filter("c.phrases", lambda p: F.size(p["at"]) > 0), lambda p: p["label"])
    per_row = texts.select("id", "row", counted.alias("c")).select(
        "id", "row", F.col("c.n").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"), base.alias("base"),
    )
    all_labels = F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))
    return per_row.join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(all_labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
