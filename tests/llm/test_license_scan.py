"""Licence scans against a plain search for the phrases."""

from __future__ import annotations

import re

from meterline.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_places(text, templates=license_scan.NAMES):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return len(words), sorted(
        (template.label, i)
        for template in templates
        for i in range(len(words))
        if words[i : i + len(template.key_words)] == template.key_words
    )


def test_names_are_found_wherever_they_stand(spark, rng):
    pieces = "GNU General Public License,|MIT|license|Apache-License|cc|BY|the|gnu|general|public|é|MİT|apac\u212ae|\n".split("|")
    texts = [" ".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(150)]
    texts += [None, "", "...", "mit", "CC BY", "xmit license", "mitélicense mit  license", "mit license " * 20_000]
    rows = list(enumerate(texts))
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        n_words, places = plain_places(texts[row["doc_id"]])
        assert (row["n_words"], sorted((x["label"], x["start"]) for x in row["places"])) == (n_words, places)


def test_notices_need_their_key_phrase(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0 (the License)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "permission is hereby granted free of charge, and nothing more",
        "permission is hereby, free of charge, granted to any person obtaining a copy of this software",
    ]
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    notices = {row["doc_id"]: [(x["label"], round(x["share"], 2)) for x in row["notices"]] for row in found}
    assert notices == {0: [("apache", 1.0)], 1: [("mit", 1.0)], 2: [("mit", 0.44)], 3: []}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "MIT License", 1), (1, "a", 2), (1, "a", 2)], "doc_id long, text string, words int")
    assert sorted(len(row["places"]) for row in license_scan.scan(docs).collect()) == [0, 0, 1]
    assert license_scan.scan(docs.limit(0)).count() == 0


def test_hundreds_of_templates_are_one_table(spark, rng):
    vocabulary = [f"w{i}" for i in range(30)]
    phrases = {" ".join(rng.choices(vocabulary, k=rng.randrange(1, 4))) for _ in range(300)}
    names = [license_scan.Template(f"l{i}", phrase, phrase) for i, phrase in enumerate(sorted(phrases))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(200))) for _ in range(40)]
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), names, []).collect()
    for row in found:
        assert sorted((x["label"], x["start"]) for x in row["places"]) == plain_places(texts[row["doc_id"]], names)[1]


def test_creative_commons_licences_are_told_apart(spark):
    work = "This work is licensed under a Creative Commons Attribution"
    texts = [f"{work} 4.0 International License.", f"{work}-ShareAlike 4.0 License", f"{work}-NonCommercial 3.0 License"]
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["notices"][0]["label"] for row in found} == {0: "cc-by", 1: "cc-by-sa", 2: "cc-by-nc"}
    assert all(len(row["notices"]) == 1 for row in found)
