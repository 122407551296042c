"""Find licenses that texts name or quote, by votes for the diagonal on which a license's words line up.

Every run of GRAM words of a document is joined with the places of the same run in the license
templates.  A match at word i of the document and word j of a template is a vote for diagonal
i - j.  A quoted license gathers its votes on one diagonal, or on neighbouring ones where words
were added or left out, so the templates found are those of which neighbouring diagonals cover
enough.  The runs themselves are compared, not only their hashes, so every vote is exact.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3  # words
SHIFT = 8  # words that a quote may have more or less than the license
SHARE = 0.5  # of a license's runs that a quote must hold
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a license, and its label.  A phrase counts only where all its words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The customary notices of common licenses, and their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "Licensed under the GNU General Public License, version 3": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version": "gpl-3",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
}


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.translate(str.maketrans(_UPPER, _LOWER)))


def template_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every run of GRAM words of the templates: ``template``, ``label``, ``phrase``, ``runs`` (of the template), ``at``, ``gram``."""
    rows = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        words = _words(text)
        runs = len(words) - GRAM + 1
        if runs < 1:
            raise ValueError(f"a license template needs {GRAM} words or more: {text!r}")
        rows += [(number, label, number < len(phrases), runs, at, " ".join(words[at:at + GRAM])) for at in range(runs)]
    return spark.createDataFrame(rows, "template int, label string, phrase boolean, runs int, at int, gram string")


def _runs_of_words(docs: DataFrame) -> DataFrame:
    """``id``, ``key``, and each run of GRAM words of the text with its place ``pos``."""
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(WORD), F.lit(0))
    # The outer transform takes a text apart once, not for every run.
    grams = F.transform(F.array(words), lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (GRAM - 1), F.lit(0))),
        lambda first, i: F.concat_ws(" ", first, *[F.get(w, i + k) for k in range(1, GRAM)])))[0]
    rows = docs.filter("text is not null").select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), grams.alias("grams"))
    return rows.select("id", "key", F.posexplode("grams").alias("pos", "gram"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The licenses that each document names or quotes.

    ``docs`` has ``doc_id`` and ``text``.  Returns for every row ``doc_id``, ``n_words``, ``score`` (the largest share of
    any template that is found, 0 to 1) and ``licenses``, a list of ``first`` and ``last`` word (from 0), ``label``,
    ``phrase`` (whether a phrase names it) and ``share``, in text order.  Null and empty texts have no words and score 0.
    Repeated rows get equal results; rows that share an id are told apart by their text.
    """
    # The templates are a few hundred rows, whatever the documents.
    places = F.broadcast(template_places(docs.sparkSession, phrases, notices).withColumn("hash", F.xxhash64("gram")))
    runs = _runs_of_words(docs)
    votes = runs.join(places, (F.xxhash64(runs["gram"]) == places["hash"]) & (runs["gram"] == places["gram"]))
    # A set, since repeated rows vote for the same places.
    template = ["id", "key", "template", "label", "phrase", "runs"]
    lines = votes.groupBy(*template, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("at"), F.min("pos").alias("low"), F.max("pos").alias("high"))
    near = Window.partitionBy("id", "key", "template").orderBy("diagonal").rangeBetween(-SHIFT, SHIFT)

    def merged(own, joined):
        return F.when(F.col("phrase"), F.col(own)).otherwise(joined)

    # Among neighbours, the diagonal with most votes stands for all, and the first of equal ones.
    votes_here = F.struct(F.size("at").alias("n"), (-F.col("diagonal")).alias("d"))
    leads = F.col("phrase") | (votes_here == F.max(votes_here).over(near))
    quotes = lines.select(
        *template, merged("at", F.array_distinct(F.flatten(F.collect_list("at").over(near)))).alias("at"),
        merged("low", F.min("low").over(near)).cast("long").alias("first"),
        (merged("high", F.max("high").over(near)) + GRAM - 1).cast("long").alias("last"), leads.alias("leads")).filter("leads")
    share = F.size("at") / F.col("runs")
    quote = F.struct("first", "last", "label", "phrase", share.alias("share"))
    enough = F.when(F.col("phrase"), share == 1).otherwise(share >= SHARE)
    found = quotes.groupBy("id", "key").agg(F.max(share).alias("score"), F.sort_array(F.collect_list(F.when(enough, quote))).alias("licenses"))
    every = docs.select("doc_id", F.xxhash64("text").alias("row_key"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    none = F.array().cast(found.schema["licenses"].dataType)
    return (every.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("key")), "left")
            .select("doc_id", "n_words", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("licenses", none).alias("licenses")))
