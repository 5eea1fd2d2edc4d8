"""Find licence notices in whole texts by their rarest words and these words' positions.

Each template is a notice with a key phrase that must be there word for word.
The templates form one table, however many they are. It lists where in the key
phrase the two words stand that the fewest documents contain. A document looks
up the templates whose rarest words it has. Where both stand at the right
distance, the phrase is checked in full, and the words of the notice around it
are compared in place.

Texts are split once. The first step stores the words of the texts that have
every word of some key phrase, and for all texts which licence words they have;
the counts of these words and the scan itself read only that.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_table
from meterline.workspace import stored

#: What separates words: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Score of a licence that is only named; a whole notice scores 1.
NAMED_SCORE = 0.5


@dataclass(frozen=True)
class Template:
    """A licence notice in lower case without punctuation, and the phrase it cannot lack."""

    label: str
    notice: str
    key: str

    @property
    def key_words(self) -> list[str]:
        return self.key.split()

    @property
    def words_before_key(self) -> int:
        return len(self.notice[: f" {self.notice} ".index(f" {self.key} ")].split())


#: Licence names: each place where one stands is counted.
NAMES = [
    Template("gpl", "gnu general public license", "gnu general public license"),
    Template("apache", "apache license", "apache license"),
    Template("cc-by", "cc by", "cc by"),
    Template("mit", "mit license", "mit license"),
]
#: Opening or customary words of common licence notices.
NOTICES = [
    Template(
        "agpl",
        "under the terms of the gnu affero general public license as published by the free software foundation",
        "gnu affero general public license",
    ),
    Template("apache", "licensed under the apache license version 2 0", "licensed under the apache license"),
    Template("boost", "distributed under the boost software license version 1 0", "boost software license"),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    *(
        Template(
            "cc-by",
            f"this work is licensed under a creative commons attribution {version}",
            f"creative commons attribution {version}",
        )
        for version in ("4 0 international license", "3 0 unported license", "license")
    ),
    Template(
        "cc-by-nc",
        "this work is licensed under a creative commons attribution noncommercial",
        "creative commons attribution noncommercial",
    ),
    Template(
        "cc-by-sa",
        "this work is licensed under a creative commons attribution sharealike",
        "creative commons attribution sharealike",
    ),
    Template(
        "cc0",
        "has waived all copyright and related or neighboring rights to this work",
        "waived all copyright and related or neighboring rights",
    ),
    Template(
        "cddl",
        "subject to the terms of the common development and distribution license",
        "common development and distribution license",
    ),
    Template(
        "epl",
        "this program and the accompanying materials are made available under the terms of the eclipse public license",
        "eclipse public license",
    ),
    Template(
        "gpl",
        "redistribute it and or modify it under the terms of the gnu general public license",
        "under the terms of the gnu general public license",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee",
        "permission to use copy modify and or distribute this software",
    ),
    Template(
        "lgpl",
        "under the terms of the gnu lesser general public license as published by the free software foundation",
        "gnu lesser general public license",
    ),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    Template(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license",
        "mozilla public license",
    ),
    Template("ofl", "this font software is licensed under the sil open font license", "sil open font license"),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
    Template(
        "zlib",
        "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
        "altered source versions must be plainly marked as such",
    ),
]
#: One row of the table of templates.
TEMPLATE_TYPE = (
    "struct<label:string, is_name:boolean, key:array<string>, notice:array<string>, before_key:int, "
    "rare:array<struct<word:string, before:int>>>"
)


def split_texts(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """A row for each text: ``doc_id``, ``n_words``, ``terms`` and ``words``.

    ``terms`` are the words of key phrases that the text has, each once. ``words``
    are all its words in order, A to Z in lower case, if these terms make up a
    whole key phrase; otherwise there are none, as no licence can be found.
    """
    # The Kelvin sign is the one other character whose lower case is a plain letter.
    lowered = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit("\u212a"), F.lit("\u212b")))
    split = docs.select("doc_id", F.array_remove(F.split(lowered, SEPARATORS), "").alias("words"))
    terms = sorted({word for template in templates for word in template.key_words})
    found = split.withColumn("terms", F.array_intersect("words", _constant(terms, "array<string>")))
    # Long words are the least common, so most phrases are ruled out by the first one.
    keys = _constant([sorted(set(t.key_words), key=len, reverse=True) for t in templates], "array<array<string>>")
    complete = F.exists(keys, lambda key: F.forall(key, lambda word: F.array_contains("terms", word)))
    nothing = F.array().cast("array<string>")
    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "terms",
        F.when(complete, F.col("words")).otherwise(nothing).alias("words"),
    )


def template_table(texts: DataFrame, names: list[Template], notices: list[Template]) -> Column:
    """All templates, with the two words of each key phrase that the fewest of ``texts`` have."""
    counts = texts.select(F.explode("terms").alias("word")).groupBy("word").count()
    documents = {row["word"]: row["count"] for row in counts.collect()}  # words of key phrases only
    rows = []
    for template in [*names, *notices]:
        key = template.key_words
        rare = sorted(dict.fromkeys(key), key=lambda word: documents.get(word, 0))
        rows.append(
            {
                "label": template.label,
                "is_name": len(rows) < len(names),
                "key": key,
                "notice": template.notice.split(),
                "before_key": template.words_before_key,
                "rare": [{"word": word, "before": key.index(word)} for word in (rare[0], rare[min(1, len(rare) - 1)])],
            }
        )
    return _constant(rows, f"array<{TEMPLATE_TYPE}>")


def scan(docs: DataFrame, names: list[Template] = NAMES, notices: list[Template] = NOTICES) -> DataFrame:
    """The licences in every text of ``docs`` (``doc_id``, ``text``), one row each.

    ``places`` has the ``label`` and ``start`` (in words, from 0) of every
    licence name; ``notices`` has the ``label`` of every notice, the ``start`` of
    its key phrase, and the ``share`` of its words that stand in place. Both are
    empty for null and empty texts and for texts without a licence.
    """
    texts = stored(split_texts(docs, [*names, *notices]), "license_scan")
    table = template_table(texts, names, notices)
    present = F.filter(table, lambda t: F.forall(t["rare"], lambda rare: F.array_contains("terms", rare["word"])))
    looked_up = texts.withColumn("templates", F.when(F.size("words") > 0, present))
    rare_words = F.array_distinct(F.flatten(F.transform("templates", lambda t: t["rare"]["word"])))
    hits = F.filter(
        F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("place"))),
        lambda x: F.array_contains("rare_words", x["word"]),
    )
    # The condition also keeps Spark from working out the rare words anew for each word.
    located = looked_up.withColumn("rare_words", rare_words).withColumn("hits", F.when(F.size("rare_words") > 0, hits))
    found = located.withColumn("found", F.flatten(F.transform("templates", _matches)))
    return found.select(
        "doc_id",
        "n_words",
        _fields(F.filter("found", lambda x: x["is_name"]), "label", "start").alias("places"),
        _fields(F.filter("found", lambda x: ~x["is_name"]), "label", "start", "share").alias("notices"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and labels of every document."""
    found = scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    labels = F.array_union("places.label", "notices.label")
    named = F.when(F.size(labels) > 0, NAMED_SCORE).otherwise(0.0)
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(named, F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )


def _constant(value: list, kind: str) -> Column:
    """A list as one constant, whatever its length."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _matches(template: Column) -> Column:
    """Where a template's key phrase begins: its rare words at the right distance, then all its words."""
    key = template["key"]
    starts = F.array_intersect(_starts_by(template["rare"][0]), _starts_by(template["rare"][1]))
    whole = F.filter(starts, lambda start: (start >= 0) & (F.slice("words", start + 1, F.size(key)) == key))
    return F.transform(
        whole,
        lambda start: F.struct(
            template["label"].alias("label"),
            template["is_name"].alias("is_name"),
            start.alias("start"),
            _share(template, start).alias("share"),
        ),
    )


def _starts_by(rare: Column) -> Column:
    """Where a phrase would begin that has ``before`` words before each place of ``word``."""
    return F.transform(F.filter("hits", lambda x: x["word"] == rare["word"]), lambda x: x["place"] - rare["before"])


def _share(template: Column, start: Column) -> Column:
    """Share of a notice's words that stand in place around its key phrase."""
    first = start - template["before_key"]
    in_place = F.filter(template["notice"], lambda word, i: F.get("words", first + i) == word)
    return F.size(in_place) / F.size(template["notice"])


def _fields(found: Column, *names: str) -> Column:
    """The named fields of each struct; an empty array for null."""
    chosen = F.transform(found, lambda x: F.struct(*(x[name].alias(name) for name in names)))
    return F.coalesce(chosen, F.array())
