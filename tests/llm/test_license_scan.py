import re

from lodgetext.llm.license_scan import BASE_PHRASES, Detection, scan_licenses, signature_rules, unsuppressed

from .conftest import by_id

TEXTS = [
    "Released under the MIT License. Under the MIT license!", "Licensed under CC BY-NC-SA 4.0", None, "",
    "SPDX-License-Identifier: GPL-3.0-only", "GNU Lesser General Public License, version 2.1",
    "Apache License, Version 2.0 and mit freundlichen Grüßen", "All rights reserved. " * 300, "submit permit",
]


def test_labels(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = by_id(scan_licenses(docs))
    labels = [sorted({d["label"] for d in found[k]["found"]}) for k in range(len(TEXTS))]
    assert labels == [["mit"], ["cc-by-nc-sa"], [], [], ["gpl-3"], ["lgpl-2.1"], ["apache-2"],
                      ["all-rights-reserved"], []]
    assert len(found[7]["found"]) == 300


def test_base_phrases_and_words_match_plain_counting(odd_docs, spark, no_docs):
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(1000 + k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string"))
    found = by_id(scan_licenses(docs))
    for row in docs.collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(words))
                        if words[k:k + len(phrase.split())] == phrase.split())
        assert found[row["doc_id"]]["n_words"] == len(words)
        assert sorted((d["start"], d["label"]) for d in found[row["doc_id"]]["base"]) == places
    assert scan_licenses(no_docs).count() == 0


def test_contained_detections_of_weaker_rules_go():
    strong, weak = Detection(2, 9, "a", 1.0, 1), Detection(3, 6, "b", 1.0, 5)
    wide, inner = Detection(20, 30, "c", 1.0, 9), Detection(22, 25, "d", 1.0, 2)
    assert unsuppressed([weak, strong, inner, wide]) == [strong, wide, inner]
    assert len(signature_rules()) > 200


def test_names_without_a_version(spark):
    """Made-up statements."""
    expected = {
        "released under the GNU GPL": "gpl", "licensed under the LGPL": "lgpl", "distributed under the AGPL": "agpl",
        "Mozilla Public License": "mpl", "available under the Eclipse Public License": "epl",
        "under the Apache License": "apache", "the Artistic License": "artistic", "PSF license": "python-2",
        "released under the GNU LGPL v3": "lgpl-3", "released under the GPL version 2": "gpl-2", "GNU GPL v3 license": "gpl-3",
        "licensed under the Mozilla Public License, version 2.0": "mpl-2", "Apache License 2.0": "apache-2",
    }
    found = by_id(scan_licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")))
    assert {text: {d["label"] for d in found[k]["found"]} for k, text in enumerate(expected)} == \
        {text: {label} for text, label in expected.items()}


def test_statements_and_everyday_sentences(spark):
    """Made-up sentences, of which some name a licence and some only look like it."""
    expected = {
        "The study was published by MIT": set(), "The award was covered by Ruby": set(),
        "He took artistic license with the truth": set(), "Please cc by noon": set(), "Apache 2.4 is a server": set(),
        "CC BY-SA 3.0": {"cc-by-sa"}, "CC BY 4.0": {"cc-by"}, "(c) 2020, GPL version 3": {"gpl-3"},
        "Dual licensed under MIT or Apache-2.0": {"mit", "apache-2"}, "under the MIT license or the GPL": {"mit", "gpl"},
        "covered by the MIT license": {"mit"}, "governed by the Apache License, Version 2.0": {"apache-2"},
        "released under the Artistic License": {"artistic"},
    }
    found = by_id(scan_licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")))
    assert {text: {d["label"] for d in found[k]["found"]} for k, text in enumerate(expected)} == expected


def _shortest(pattern: str) -> set[str]:
    """The texts of every alternative of a rule's pattern, without its optional parts."""
    def sequence(at: int) -> tuple[set[str], int]:
        every, these = set(), {""}
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                every, these, at = every | these, {""}, at + 1
                continue
            if pattern[at] == "(":
                part, at = sequence(at + 1)
            elif pattern[at] == "[":
                part, at = {pattern[at + 1]}, pattern.index("]", at)
            else:
                part = {pattern[at]}
            at += 1
            if pattern[at:at + 1] == "?":
                at += 1
            else:
                these = {a + b for a in these for b in part}
        return every | these, at

    return sequence(0)[0]


def test_every_alternative_contains_its_keyword():
    for rule in signature_rules():
        texts = _shortest(rule.pattern.pattern.decode().removesuffix("(?= )"))
        assert all(" " + rule.keyword.decode() in text and rule.pattern.match(f"{text} ".encode()) for text in texts), rule
