"""Licence notices in texts, found through a positional index of rare licence words.

Each template is a notice's wording and the key phrase that it must contain. The
index holds, for every template, the wording's rarest words by their document
frequency in the corpus, with their positions. A file's words are looked up in
it; postings that agree on where the notice would begin speak for one place, and
the key phrase must stand there word by word. All of it runs as DataFrame
expressions within each row, so no file waits for another.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import unused_name

#: Words are runs of digits, letters a to z and everything beyond ASCII, after A-Z became a-z.
IN_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Label: (wording, key phrase).
TEMPLATES = {
    "mit": ("released under the mit license", "mit license"),
    "mit-full": ("permission is hereby granted free of charge to any person obtaining a copy of this software",
                 "permission is hereby granted free of charge to any person obtaining"),
    "apache": ("licensed under the apache license version 2 0", "apache license"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",
            "redistribution and use in source and binary forms"),
    "gnu-gpl": ("licensed under the gnu general public license version 3", "gnu general public license"),
    "gnu-lgpl": ("licensed under the gnu lesser general public license version 3", "gnu lesser general public license"),
    "gnu-agpl": ("licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    "mpl": ("subject to the terms of the mozilla public license version 2 0", "mozilla public license"),
    "cc-by-nc": ("licensed under cc by nc 4 0", "cc by nc"),
    "cc-by-sa": ("licensed under cc by sa 4 0", "cc by sa"),
    "cc-attribution": ("licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    "apache-notice": ("you may not use this file except in compliance with the license", "use this file except in compliance with the license"),
    "gnu-notice": ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
                   "as published by the free software foundation", "redistribute it and or modify it under the terms of the gnu"),
    "bsd-3": ("neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission",
              "products derived from this software without specific prior written permission"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies",
            "permission to use copy modify and or distribute this software"),
    "zlib": ("altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
             "altered source versions must be plainly marked"),
    "bsl": ("permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
            "accompanying documentation covered by this license", "permission is hereby granted free of charge to any person or organization"),
    "epl": ("made available under the terms of the eclipse public license", "eclipse public license"),
    "ofl": ("this font software is licensed under the sil open font license version 1 1", "sil open font license"),
    "unlicense": ("this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    "cc0": ("to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
            "waived all copyright and related or neighboring rights"),
    "proprietary": ("unauthorized copying of this file via any medium is strictly prohibited", "unauthorized copying of this file"),
}
RARE_WORDS = 4
#: No wording has as many words; texts have fewer than the other number.
LONGEST, PLACES = 64, 1 << 32
#: Every key phrase holds one of these words, or "cc by".
KEY_WORDS = ("license", "permission", "redistribut", "commons", "unauthorized", "altered", "unencumbered", "neighboring")


def lowered(text: Column) -> Column:
    return F.translate(text, LETTERS, LETTERS.lower())


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lowered(text), F.lit(f"({IN_WORD}+)"), F.lit(1))


def _place(phrase: str) -> str:
    return f"(?<!{IN_WORD}){GAP.join(phrase.split())}(?!{IN_WORD})"


ANY_PHRASE = f"(?i)(?:{'|'.join(map(_place, PHRASES.values()))})"


def _may_hold_notice(text: Column) -> Column:
    """A cheap test that every text with a key phrase passes."""
    low = F.lower(text)
    return reduce(Column.__or__, [low.contains(part) for part in KEY_WORDS] + [low.rlike(r"cc[^0-9a-z]+by")])


def rare_words(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """The inverse document frequency of every template word over all texts; one row a word reaches the driver."""
    vocabulary = sorted({w for wording, _ in TEMPLATES.values() for w in wording.split()})
    held = F.array_intersect(_words(F.coalesce(F.col(text_col), F.lit(""))), F.array(*map(F.lit, vocabulary)))
    found = F.explode(F.array_append(held, F.lit("")))  # the empty word counts the texts
    counts = {r["word"]: r["count"] for r in docs.select(found.alias("word")).groupBy("word").count().collect()}
    total = counts.get("", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 0.5)) for w in vocabulary}


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the licence notices of each text.

    Adds ``n_words``; ``n_base``, the places of the base phrases, with the word
    numbers of the first and last as ``first_word`` and ``last_word`` (null without
    any); ``base_labels`` and ``labels``, sorted and joined by commas; and ``score``,
    1 for a base phrase, else the weight share of the best notice's rare words.
    These replace columns of their names. A null text counts as empty.
    """
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    docs = docs.drop(*new)
    found_words, found_places, found_notices, found_base = (unused_name(docs, n) for n in ("__words", "__places", "__notices", "__base"))
    weights = rare_words(docs, text_col)
    postings, keys = [], []
    for number, (wording, key) in enumerate(TEMPLATES.values()):
        words = wording.split()
        rarest = sorted(set(words), key=lambda w: (-weights[w], w))[:RARE_WORDS]
        total = sum(weights[w] for w in rarest)
        postings += [(w, number, i, weights[w] / total) for i, w in enumerate(words) if w in rarest and words.index(w) == i]
        start = next(i for i in range(len(words)) if words[i:i + len(key.split())] == key.split())
        keys.append((start, key.split()))
    index = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(t).cast("long").alias("number"), F.lit(i).alias("at"), F.lit(s).alias("weight"))
                      for w, t, i, s in postings])
    indexed = F.array(*map(F.lit, sorted({p[0] for p in postings})))
    mandatory = F.array(*[F.struct(F.lit(i).alias("at"), F.array(*map(F.lit, k)).alias("words")) for i, k in keys])
    names = F.array(*map(F.lit, TEMPLATES))

    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.when(_may_hold_notice(text), _words(text))
    hits = F.filter(F.transform(F.col(found_words), lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: F.array_contains(indexed, h["word"]))
    # a place is one number, its template's and where the notice would begin, so that places are told apart by hashing
    places = F.array_distinct(F.flatten(F.transform(hits, lambda h: F.transform(
        F.filter(index, lambda p: p["word"] == h["word"]), lambda p: p["number"] * PLACES + h["at"] - p["at"] + LONGEST))))
    template = lambda p: F.floor(p / PLACES).cast("int")
    start = lambda p: (p % PLACES).cast("int") - LONGEST

    def stands(p: Column) -> Column:
        key = F.get(mandatory, template(p))
        begin = start(p) + key["at"]
        return (begin >= 0) & (F.slice(F.col(found_words), F.greatest(begin, F.lit(0)) + 1, F.size(key["words"])) == key["words"])

    share = lambda p: F.aggregate(F.filter(index, lambda i: (i["number"] == template(p)) & F.equal_null(F.get(F.col(found_words), start(p) + i["at"]), i["word"])),
                                  F.lit(0.0), lambda s, i: s + i["weight"])
    notices = F.transform(F.filter(F.col(found_places), stands), lambda p: F.struct(F.get(names, template(p)).alias("label"), share(p).alias("share")))

    count = lambda x: F.regexp_count(x, F.lit(f"{IN_WORD}+")).cast("long")
    has_base = F.col("n_base") > 0
    before = lambda greed: F.when(has_base, count(F.regexp_extract(text, f"(?s)^(.*{greed}){ANY_PHRASE}", 1)))
    base = F.when(has_base, F.array_compact(F.array(*[F.when(text.rlike(f"(?i){_place(p)}"), F.lit(label)) for label, p in PHRASES.items()]))
                  ).otherwise(F.array().cast("array<string>"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    found = F.coalesce(F.col(found_notices), F.array().cast("array<struct<label:string,share:double>>"))
    return (docs.withColumns({"n_words": count(text), "n_base": F.regexp_count(text, F.lit(ANY_PHRASE)).cast("long"), found_words: words})
            .withColumn(found_places, places).withColumn(found_notices, notices).withColumn(found_base, base)
            .withColumns({"first_word": before("?"), "last_word": before(""), "base_labels": joined(F.col(found_base)),
                          "labels": joined(F.concat(F.col(found_base), F.transform(found, lambda n: n["label"]))),
                          "score": F.when(has_base, F.lit(1.0)).otherwise(
                              F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform(found, lambda n: n["share"])), F.lit(0.0))))})
            .select(*docs.columns, *new))


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
