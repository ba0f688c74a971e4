"""Licence notices in texts, found through a positional index of rare words."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import lower_ascii


class Notice(NamedTuple):
    """A licence's usual notice; ``key`` is the phrase in it that must stand complete."""

    label: str
    text: str
    key: str


#: Notices whose key phrases count as places of a licence.
BASE_NOTICES = (
    Notice("mit", "released under the mit license", "mit license"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("gpl", "licensed under the gnu general public license version 3", "general public license"),
)
#: Notices that only add labels.
MORE_NOTICES = (
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("bsd", "redistribution and use in source and binary forms", "use in source and binary forms"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    # Whole licence texts often stand without the licence's name; these are their first sentences.
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction", "permission is hereby granted free of charge"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted provided that the above copyright notice and this permission notice appear in all copies",
           "permission to use copy modify and or distribute this software"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software released into the public domain"),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
           "use this file except in compliance with the license"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation", "free software you can redistribute it and or modify it under the terms"),
    Notice("all-rights-reserved", "copyright all rights reserved", "all rights reserved"),
)


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; null has none."""
    return F.array_remove(
        F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def inverse_frequencies(docs: DataFrame, text_col: str, words: Sequence[str]) -> dict[str, float]:
    """For each of a few words, the log of all documents over those that hold it."""
    vocabulary = F.array(*[F.lit(w) for w in words])
    holders = docs.select(F.explode(F.array_append(
        F.array_intersect(vocabulary, words_of(F.col(text_col))), F.lit(""))).alias("word"))
    counts = {r.word: r.n for r in holders.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    everything = counts.get("", 0)
    return {w: math.log((everything + 1) / (counts.get(w, 0) + 1)) + 1e-9 for w in words}


def find_notices(words: Column, notices: Sequence[Notice], idf: dict[str, float]) -> Column:
    """Where the notices' key phrases stand: ``start``, ``notice`` (its number) and the ``share`` of it that is there.

    The index has postings for the two rarest words of each key phrase, with the
    notice and the word's place in the phrase. A text is searched only if it
    holds one of the rarest. Each place of a posted word, less the posting's, is
    where the phrase would start. Where both words give the same start, the
    phrase must stand complete. The share is the inverse frequency of those
    notice words that stand at their place around it, over that of all of them.
    """
    literal = lambda rows: F.array(*[F.array(*map(F.lit, row)) for row in rows])
    keys, texts = [n.key.split() for n in notices], [n.text.split() for n in notices]
    before = [next(i for i in range(len(text)) if text[i:i + len(key)] == key) for key, text in zip(keys, texts)]
    weights = [[idf[w] / sum(idf[v] for v in text) for w in text] for text in texts]
    rarest = [sorted(range(len(key)), key=lambda i: (-idf[key[i]], i)) for key in keys]

    def starts(nth: int) -> tuple[Column, Column]:
        """The words posted as the ``nth`` rarest of a phrase (the only one where it has no more), and the starts they give."""
        postings: dict[str, list[Column]] = {}
        for number, (key, places) in enumerate(zip(keys, rarest)):
            place = places[min(nth, len(places) - 1)]
            postings.setdefault(key[place], []).append(F.struct(F.lit(number).alias("notice"), F.lit(place).alias("place")))
        posted = F.array(*map(F.lit, postings))
        index = F.create_map(*[x for word, held in postings.items() for x in (F.lit(word), F.array(*held))])
        held = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(posted, w), F.struct(w.alias("word"), i.alias("at")))),
                        lambda x: x.isNotNull())
        return posted, F.flatten(F.transform(held, lambda x: F.transform(F.try_element_at(index, x.word), lambda posting: F.struct(
            (x.at - posting.place).alias("start"), posting.notice.alias("notice")))))

    def share(found: Column) -> Column:
        begin = found.start - F.get(F.array(*map(F.lit, before)), found.notice)
        there = F.transform(F.get(literal(texts), found.notice), lambda w, i: F.when(
            F.get(words, begin + i) == w, F.get(F.get(literal(weights), found.notice), i)).otherwise(0.0))
        return F.least(F.lit(1.0), F.aggregate(there, F.lit(0.0), lambda total, x: total + x))

    (rare, by_first), (_, by_second) = starts(0), starts(1)
    key = lambda found: F.get(literal(keys), found.notice)
    complete = F.filter(F.array_intersect(by_first, by_second), lambda x: (x.start >= 0) & (F.slice(words, F.greatest(x.start, F.lit(0)) + 1, F.size(key(x))) == key(x)))
    found = F.transform(complete, lambda x: F.struct(
        x.start.cast("long").alias("start"), x.notice.alias("notice"), share(x).alias("share")))
    return F.when(F.arrays_overlap(words, rare), found).otherwise(F.array().cast("array<struct<start:bigint,notice:int,share:double>>"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  base: Sequence[Notice] = BASE_NOTICES, more: Sequence[Notice] = MORE_NOTICES) -> DataFrame:
    """Licences that each text names, and where.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the ``base`` key
    phrases), ``first_word`` and ``last_word`` (the first and last such place,
    words counted from 0), ``base_labels``, ``labels`` (those of ``more`` too;
    sorted, comma-joined) and ``score``: the best share of a notice's words,
    weighed by their rarity in ``docs``, that stands around a key phrase.

    One pass counts how many texts hold each notice word; the second looks up
    the rarest ones in the index of :func:`find_notices`. Rows stay where they
    were read, so a frequent source or repeated rows cost no more than others. A
    text that is null, empty or without licences has no places, empty labels and
    score 0.
    """
    notices = [*base, *more]
    idf = inverse_frequencies(docs, text_col, sorted({w for n in notices for w in n.text.split()}))
    words = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    found = words.select("doc_id", F.size("words").cast("long").alias("n_words"), find_notices(F.col("words"), notices, idf).alias("found"))
    found = found.withColumn("base", F.filter("found", lambda x: x.notice < len(base)))
    name = F.array(*[F.lit(n.label) for n in notices])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: F.get(name, x.notice)))), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        labels("base").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))
