"""License texts in documents, by an exact set-similarity join with license templates.

A template matches a text block, a run of as many words as the template has, that
holds a given share of the template's different words.  All words are ordered by
how many documents of the corpus hold them, rarest first.  Three filters then leave
few blocks to compare, and lose none that matches:

* prefix: such a block holds one of the template's rarest words;
* length: enough words of the text lie around that word;
* position: of the template's words after it in the order, enough lie around it too.

The templates are a short fixed table, which every task holds, so no text is shuffled.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What stands between words: every ASCII character but digits and letters.
BREAKS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: Share of a template's different words that a block must hold.
CONTAINMENT = 0.8


@dataclass(frozen=True)
class Template:
    """A license text under its label; the words of a `phrase` must stand as they are, one after another."""

    label: str
    text: str
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return [w for w in re.split(BREAKS, self.text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))) if w]


PHRASES = (
    Template("mit", "MIT License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("gpl", "General Public License", phrase=True),
)

#: Opening or telling passages of common license notices.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, "
             "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
             "http://www.apache.org/licenses/LICENSE-2.0"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
             "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc", "This work is licensed under a Creative Commons Attribution International License"),
    Template("cc", "Licensed under CC BY-NC 4.0"),
    Template("cc", "Licensed under CC BY-SA 4.0"),
)
TEMPLATES = PHRASES + NOTICES


def text_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BREAKS), "")


def word_order(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, int]:
    """Number of documents that hold each word of the templates; the result has one entry a template word."""
    vocabulary = sorted({w for t in templates for w in t.words})
    held = F.array_intersect(text_words(F.col("text")), F.lit(vocabulary))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts.collect()}


def prefix_entries(templates: tuple[Template, ...], counts: dict[str, int], containment: float) -> dict[str, list[Column]]:
    """For each word in a template's prefix, what is needed to compare the blocks around it.

    A block with `need` of a template's n different words lacks n - need of them at
    most, so it holds one of the n - need + 1 rarest.
    """
    entries: dict[str, list[Column]] = {}
    for t in templates:
        words = sorted(set(t.words), key=lambda w: (counts[w], w))
        need = len(words) if t.phrase else math.ceil(containment * len(words))
        for place in range(len(words) - need + 1):
            entry = F.struct(
                F.lit(t.label).alias("label"),
                F.lit(t.phrase).alias("phrase"),
                F.lit(t.words).alias("text"),
                F.lit(words).alias("words"),
                F.lit(words[place + 1 :]).cast("array<string>").alias("later"),
                F.lit(need).alias("need"),
            )
            entries.setdefault(words[place], []).append(entry)
    return entries


def matching_blocks(words: Column, entries: dict[str, list[Column]]) -> Column:
    """label, phrase, start and share of the best matching block around each prefix word."""
    rare = F.lit(sorted(entries))
    table = F.create_map(*(c for w in sorted(entries) for c in (F.lit(w), F.array(*entries[w]))))
    marked = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: F.array_contains(rare, x["word"]))
    shared = lambda a, b: F.size(F.array_intersect(a, b))

    def best_block(at: Column, t: Column) -> Column:
        length = F.size(t["text"])
        first = F.greatest(at - length + 1, F.lit(0))
        around = F.slice(words, first + 1, at + length - first)
        possible = (F.size(around) >= t["need"]) & (shared(t["later"], around) + 1 >= t["need"])
        block = lambda start: F.slice(words, start + 1, length)
        compared = F.transform(
            F.sequence(first, at),
            lambda start: F.struct(
                F.when(t["phrase"] & (block(start) != t["text"]), 0).otherwise(shared(t["words"], block(start))).alias("shared"),
                (-start).alias("before"),
            ),
        )
        best = F.when(possible, F.array_max(compared))
        return F.struct(
            t["label"].alias("label"), t["phrase"].alias("phrase"), (-best["before"]).cast("long").alias("start"),
            F.when(best["shared"] >= t["need"], best["shared"] / F.size(t["words"])).alias("share"),
        )

    found = F.flatten(F.transform(marked, lambda x: F.transform(F.element_at(table, x["word"]), lambda t: best_block(x["at"], t))))
    return F.array_distinct(F.filter(found, lambda b: b["share"].isNotNull()))


BLOCKS = "array<struct<label:string,phrase:boolean,start:bigint,share:double>>"


def license_blocks(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, n_words and `blocks`, the text blocks that match a template, for each row of `docs`.

    A block has its template's label, whether that is a phrase, its first word's number
    from 0 and the share of the template's words that it holds.  Of the overlapping
    blocks around one rare word only the best is listed, the first of equals.  A null or
    empty text has no words and no blocks.  Rows are neither merged nor dropped; an empty
    table gives no rows, and other columns are ignored.
    """
    entries = prefix_entries(templates, word_order(docs, templates), containment)
    some = F.arrays_overlap("words", F.lit(sorted(entries)))
    none = F.expr(f"cast(array() as {BLOCKS})")
    return docs.select("doc_id", text_words(F.col("text")).alias("words")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(some, matching_blocks(F.col("words"), entries)).otherwise(none).alias("blocks"),
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Places of the license phrases, and all labels, for each row of `docs`.

    `score` is the largest share of a template's words that a block holds, 0 without
    matching blocks.  Odd rows are treated as in :func:`license_blocks`.
    """
    starts = F.transform(F.filter("blocks", lambda b: b["phrase"]), lambda b: b["start"])
    labels = lambda blocks: F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")
    return license_blocks(docs).select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.filter("blocks", lambda b: b["phrase"])).alias("base_labels"),
        labels(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["share"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License texts in every text of `documents`."""
    return license_report(spark.read.parquet(f"{tables}/documents.parquet"))
