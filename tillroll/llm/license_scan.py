"""License scans: a positional index of the rarest words of known licence notices.

Each notice is a sequence of words with a key phrase that must be present.
The index keeps, for every notice, its few words that are rarest in the corpus
(highest inverse document frequency) with their offsets in the notice.  A file
is looked up by those words alone: each hit proposes the place where the notice
would start, places that the notice's words agree on are kept, and the key
phrase is then compared word by word.  Files without any rare licence word,
which are nearly all, stop at one set intersection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import ascii_lower, read_corpus

#: Everything that is no word character: ASCII other than digits and lower-case letters.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words and the phrase in it that is mandatory."""

    label: str
    text: str
    key: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_words(self) -> list[str]:
        return (self.key or self.text).split()

    @property
    def key_offset(self) -> int:
        k = len(self.key_words)
        return next(i for i in range(len(self.words)) if self.words[i : i + k] == self.key_words)


#: Phrases that are counted wherever they stand.
PHRASES = [
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
]

#: Labels and how an SPDX tag names the licence, as words.
SPDX = {
    "mit": "mit",
    "apache-2": "apache 2",
    "isc": "isc",
    "bsd": "bsd",
    "gpl-2": "gpl 2",
    "gpl-3": "gpl 3",
    "lgpl": "lgpl",
    "agpl-3": "agpl 3",
    "mpl-2": "mpl 2",
    "epl-2": "epl 2",
    "cc-by-nc": "cc by nc",
    "cc-by-sa": "cc by sa",
    "cc0-1": "cc0 1",
    "unlicense": "unlicense",
    "zlib": "zlib",
    "bsl-1": "bsl 1",
}

#: Opening paragraphs, headers and tags of public licences, recognised by their key phrases.
NOTICES = [
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
        "granted free of charge to any person obtaining a copy",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "distribute this software for any purpose with or without fee",
    ),
    Notice(
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "licensed under the apache license version 2",
    ),
    Notice(
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
        "for any damages arising from the use of this software",
        "in no event will the authors be held liable for any damages",
    ),
    Notice("bsl-1", "distributed under the boost software license version 1 0", "boost software license version 1"),
    Notice("epl-2", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2"),
    Notice("cc0-1", "creative commons cc0 1 0 universal", "cc0 1 0 universal"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    *[
        Notice(f"gpl-{v}", f"under the terms of {wording}", wording)
        for v in (3, 2)
        for wording in (
            # The usual header of a source file, with and without "any later version", and its shorter form.
            f"the gnu general public license as published by the free software foundation either version {v}",
            f"the gnu general public license as published by the free software foundation version {v}",
            f"version {v} of the gnu general public license",
        )
    ],
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl-3", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "creative commons attribution sharealike", "creative commons attribution sharealike"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    *[Notice(label, f"spdx license identifier {words}") for label, words in SPDX.items()],
]


def license_words(text: Column) -> Column:
    """The lower-cased words of a text; none for NULL."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster; beyond ASCII it only makes ASCII letters out of these two.
    folds = text.contains("\u212a") | text.contains("\u0130")
    spaced = F.regexp_replace(F.when(folds, ascii_lower(text)).otherwise(F.lower(text)), NO_WORD, " ")
    return F.array_remove(F.split(spaced, " "), "")


def word_frequencies(docs: DataFrame, notices: list[Notice]) -> dict[str, int]:
    """In how many documents each word of the notices stands (one number a word)."""
    known = sorted({w for n in notices for w in n.words})
    rows = (
        docs.select(F.explode(F.array_intersect(license_words(F.col("text")), F.array(*map(F.lit, known)))).alias("w"))
        .groupBy("w")
        .count()
        .collect()
    )
    return {w: 0 for w in known} | {r["w"]: r["count"] for r in rows}


def scan_licenses(
    docs: DataFrame, phrases: list[Notice] = PHRASES, notices: list[Notice] = NOTICES, anchors: int = 2
) -> DataFrame:
    """Licence phrases and notices in every document.

    ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id,
    n_words, n_base (places of ``phrases``), first_word and last_word (smallest
    and largest start of one; NULL without any), base_labels (of ``phrases``),
    labels (with those of ``notices``), and score: the largest share of a
    notice's words that stand in their places, 0 without a licence.  A NULL or
    empty text has no words and no labels; repeated documents each get a row.

    ``anchors``: how many of its rarest words a notice is indexed by.
    """
    templates = [*phrases, *notices]
    seen = word_frequencies(docs, templates)
    postings: dict[str, list[Column]] = {}
    for t, notice in enumerate(templates):
        at, key = notice.key_offset, notice.key_words
        rare = sorted(set(key), key=lambda w: (seen[w], w))[:anchors]
        for i, w in enumerate(key):
            if w in rare:
                postings.setdefault(w, []).append(F.struct(F.lit(t).alias("t"), F.lit(at + i).alias("offset")))
    need = F.array(*[F.lit(sum(w in sorted(set(n.key_words), key=lambda w: (seen[w], w))[:anchors] for w in n.key_words)) for n in templates])
    index = F.create_map(*[x for w, p in postings.items() for x in (F.lit(w), F.array(*p))])
    rare_words = F.array(*map(F.lit, postings))
    strings = lambda words: F.array(*map(F.lit, words))
    keys = F.array(*[strings(n.key_words) for n in templates])
    offsets = F.array(*[F.lit(n.key_offset) for n in templates])
    texts = F.array(*[strings(n.words) for n in templates])
    labels = strings([n.label for n in templates])

    words = F.col("words")
    anywhere = F.flatten(
        F.transform(
            F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: F.array_contains(rare_words, x["w"])),
            lambda x: F.transform(F.element_at(index, x["w"]), lambda p: F.struct(p["t"].alias("t"), (x["i"] - p["offset"]).alias("start"))),
        )
    )
    # A key phrase that would begin before the text cannot be in it.
    proposed = F.filter(anywhere, lambda x: x["start"] + F.get(offsets, x["t"]) >= 0)
    # Sorted proposals: a place that all indexed words of the notice agree on fills a run of that length.
    places = F.filter(
        F.col("proposed"),
        lambda x, i: (F.get(F.col("proposed"), i + F.get(need, x["t"]) - 1) == x)
        & ((i == 0) | (F.get(F.col("proposed"), i - 1) != x))
        & (F.slice(words, x["start"] + F.get(offsets, x["t"]) + 1, F.size(F.get(keys, x["t"]))) == F.get(keys, x["t"])),
    )
    share = lambda x: F.size(
        F.filter(F.get(texts, x["t"]), lambda w, i: F.coalesce(F.get(words, x["start"] + i) == w, F.lit(False)))
    ) / F.size(F.get(texts, x["t"]))
    named = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: F.get(labels, x["t"])))), ",")
    none = F.array().cast("array<struct<t:int,start:int>>")
    base = F.filter("places", lambda x: x["t"] < len(phrases))
    return (
        docs.select("doc_id", license_words(F.col("text")).alias("words"))
        .withColumn("proposed", F.when(F.arrays_overlap(words, rare_words), F.array_sort(proposed)).otherwise(none))
        .withColumn("places", F.when(F.size("proposed") > 0, places).otherwise(none))
        .withColumn("base", base)
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.size("base").cast("long").alias("n_base"),
            F.array_min(F.transform("base", lambda x: x["start"])).cast("long").alias("first_word"),
            F.array_max(F.transform("base", lambda x: x["start"])).cast("long").alias("last_word"),
            named(F.col("base")).alias("base_labels"),
            named(F.col("places")).alias("labels"),
            F.coalesce(F.array_max(F.transform("places", share)), F.lit(0.0)).alias("score"),
        )
    )


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every row of ``documents`` for licence phrases and notices."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))
