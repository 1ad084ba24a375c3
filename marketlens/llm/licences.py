"""Licence notices in documents: fixed phrases, and blocks of text that contain most of a known notice.

Everything here is a DataFrame expression. The words of the known notices have
one order over the corpus, rare ones first. A block that holds enough of a
notice's words must hold one of its first few, so blocks meet notices only
there; the length of both word lists and the place of the shared word rule out
most of the rest before the lists are compared.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.graph import saved

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Sentences that licences ask to be kept with the work.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction including without limitation the rights "
           "to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
           "following conditions are met redistributions of source code must retain the above copyright notice this list of "
           "conditions and the following disclaimer",
    "apache": "you may not use this file except in compliance with the license unless required by applicable law or agreed to in "
              "writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
           "as published by the free software foundation either version 3 of the license or at your option any later version",
    "cc-by-sa": "this work is licensed under the creative commons attribution sharealike 4 0 international license to view a copy of "
                "this license visit http creativecommons org licenses by sa 4 0",
}
#: Share of a notice's different words that a block must hold, and the least words of a block; a new block starts every half block.
CONTAINMENT, BLOCK_WORDS = 0.8, 200


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case; the two other characters whose lower case has an ASCII letter stay as they are."""
    special = F.contains(text, F.lit("K")) | F.contains(text, F.lit("İ"))
    return F.when(special, F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lower(text))


def _texts(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")


def _places(words: Column, phrases: dict[str, str]) -> Column:
    """Where a phrase's words stand in a row: structs of label and number of the first word."""
    def found(parts: list[str], label: str) -> Column:
        places = F.transform(words, lambda _, i: F.struct(F.lit(label).alias("label"), i.alias("word")))
        return F.filter(places, lambda p: reduce(and_, (F.get(words, p["word"] + k) == part for k, part in enumerate(parts))))

    nothing = F.array().cast("array<struct<label:string,word:int>>")
    return F.concat(*(F.when(F.arrays_overlap(words, _texts([phrase.split(" ")[0]])), found(phrase.split(" "), label)).otherwise(nothing)
                      for phrase, label in phrases.items()))


def by_block_words(notices: dict[str, str]) -> dict[int, dict[str, str]]:
    """The notices by the words of the blocks that they are looked for in: at least twice their own, so that half a block holds them."""
    sizes: dict[int, dict[str, str]] = {}
    for label, text in notices.items():
        block = BLOCK_WORDS
        while block < 2 * len(text.split(" ")):
            block *= 2
        sizes.setdefault(block, {})[label] = text
    return sizes


def _notice_blocks(rows: DataFrame, notices: dict[str, str], containment: float, block_words: int) -> DataFrame:
    """The notices (doc, label, share) of which a block of a document holds at least the share ``containment``."""
    wanted = {label: sorted(set(text.split(" "))) for label, text in notices.items()}
    least = {label: ceil(containment * len(words)) for label, words in wanted.items()}
    # As many rows as the notices have different words, whatever the corpus.
    common = {r["word"]: r["count"] for r in rows.select(F.explode("known").alias("word")).groupBy("word").count().collect()}
    order = sorted({w for words in wanted.values() for w in words}, key=lambda w: (common.get(w, 0), w))
    index = [(label, word, i, len(words), least[label], words)
             for label, words in ((k, [w for w in order if w in v]) for k, v in wanted.items())
             for i, word in enumerate(words[:len(words) - least[label] + 1])]
    index = rows.sparkSession.createDataFrame(index, "label string, word string, place int, size int, least int, notice array<string>")

    fewest = min(least.values())
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(block_words // 2))
    blocks = rows.where(F.size("words") >= fewest).select("doc", "words", F.explode(starts).alias("start"))
    blocks = blocks.select("doc", "start", F.array_intersect(_texts(order), F.slice("words", F.col("start") + 1, F.lit(block_words))).alias("held"))
    heads = blocks.where(F.size("held") >= fewest).select("*", F.posexplode("held").alias("at", "word"))
    room = F.least(F.col("size") - F.col("place"), F.size("held") - F.col("at"))
    near = heads.join(index, "word").where((F.size("held") >= F.col("least")) & (room >= F.col("least")))
    share = F.size(F.array_intersect("notice", "held")) / F.col("size")
    return (near.select("doc", "label", "least", "size", share.alias("share")).where("share * size >= least")
            .groupBy("doc", "label").agg(F.max("share").alias("share")))


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  containment: float = CONTAINMENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and notices in every whole text.

    Words are runs of digits, letters a-z (A-Z in lower case) and non-ASCII
    characters. Returns one row per row of ``docs``: the id column,
    ``n_words``, ``n_base`` (places where a phrase stands), ``first_word`` and
    ``last_word`` (the smallest and largest place, counted in words from 0;
    null without any), ``base_labels`` and ``labels`` (sorted, comma-joined;
    the second with the labels of ``notices`` found) and ``score``: 1 with a
    phrase, else the largest share of a notice found, else 0. A notice is
    found wherever it stands, whatever its length. Null and empty texts
    have no words. Ids must be unique.
    """
    known = sorted({w for text in notices.values() for w in text.split(" ")})
    fewest = min((ceil(containment * len(set(text.split(" ")))) for text in notices.values()), default=1)
    rows = docs.select(F.col(id_column).alias("doc"), F.regexp_extract_all(lower_ascii(F.coalesce(text_column, F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))
    rows = rows.select("doc", "words", F.array_intersect("words", _texts(known)).alias("known"))
    rows = saved(rows.select("doc", F.size("words").cast("long").alias("n_words"), _places(F.col("words"), phrases).alias("places"), "known",
                             F.when(F.size("known") >= fewest, F.col("words")).alias("words")), "licence-words")

    labels = F.array_distinct("places.label")
    rows_out = rows.select("doc", "n_words", "places", labels.alias("base"))
    if notices:
        found = reduce(DataFrame.union, (_notice_blocks(rows, some, containment, block) for block, some in by_block_words(notices).items()))
        held = found.groupBy("doc").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
        rows_out = rows_out.join(held, "doc", "left")
    else:
        rows_out = rows_out.withColumns({"more": _texts([]), "share": F.lit(None).cast("double")})
    joined = [F.array_join(F.array_sort(x), ",") for x in (F.col("base"), F.array_union("base", F.coalesce("more", _texts([]))))]
    return rows_out.select(
        F.col("doc").alias(id_column), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").cast("long").alias("first_word"), F.array_max("places.word").cast("long").alias("last_word"),
        joined[0].alias("base_labels"), joined[1].alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
