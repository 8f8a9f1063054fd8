import random

from pyspark.sql import functions as F

from lodgetext.llm.fingerprints import (GRAM, WINDOW, fingerprint_edits, gram_hashes, gram_positions,
                                        with_fingerprint)

from .conftest import by_id, words


def test_choice_of_grams(spark):
    """Every window holds a chosen gram, and it is the window's least, the rightmost of equals."""
    texts = [words(1, 40), "a b " * 30, "short", "", None]
    every = with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "text", "print")
    rows = by_id(every.withColumn("positions", gram_positions("print")))
    for k, text in enumerate(texts[:2]):
        split = text.split()
        grams = [tuple(split[i:i + GRAM]) for i in range(len(split) - GRAM + 1)]
        hashes = {r["g"]: r["h"] for r in spark.createDataFrame(
            [(" ".join(g), *g) for g in set(grams)], "g string, a string, b string, c string")
            .select("g", F.xxhash64("a", "b", "c").bitwiseAND(F.lit((1 << 32) - 1)).alias("h")).collect()}
        values = [hashes[" ".join(g)] for g in grams]
        chosen = {max(range(s, s + WINDOW), key=lambda i: (-values[i], i)) for s in range(len(grams) - WINDOW + 1)}
        assert set(rows[k]["positions"]) == chosen
    assert [len(rows[k]["print"]) for k in (2, 3, 4)] == [1, 1, 1]


def test_shared_passages_share_a_gram(spark):
    shared = words(9, GRAM + WINDOW - 1)
    both = spark.createDataFrame([(f"{words(k, 20)} {shared} {words(k + 50, 20)}", f"{shared} {words(k + 90, 9)}")
                                  for k in range(20)], "a string, b string")
    both = with_fingerprint(with_fingerprint(both, "a", "pa"), "b", "pb")
    assert both.where(F.arrays_overlap(gram_hashes("pa"), gram_hashes("pb"))).count() == 20


def test_edits_of_odd_texts(odd_docs, no_docs, repeated_docs):
    docs = sorted((r["doc_id"], r["text"] or "") for r in odd_docs.collect())
    found = by_id(fingerprint_edits(odd_docs))
    for k, (i, text) in enumerate(docs):
        half = len(text) // 2
        assert found[i]["edited"] == text[:len(text) - half] + docs[(k + 1) % len(docs)][1][:half]
        assert found[i]["n_chars"] == len(text) and 0 <= found[i]["near_next"] <= 1
    assert found[63]["fingerprint"] == found[73]["fingerprint"] and found[63]["near_next"] == 1.0
    assert fingerprint_edits(no_docs).count() == 0
    fingerprint_edits(repeated_docs).collect()


def test_half_edited_texts_without_spaces(spark):
    """Made-up texts of random characters: Chinese, Japanese and Thai ones, and one long run of letters."""
    pick = random.Random(4)
    scripts = [(0x4E00, 0x9000), (0x3041, 0x3090), (0x0E01, 0x0E2E), (0x61, 0x7A)]
    texts = ["".join(chr(pick.randint(*script)) for _ in range(400)) for script in scripts]
    texts.append("\u3002\n".join(texts[0][k:k + 12] for k in range(0, 400, 12)))
    found = by_id(fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert all(0.2 < found[k]["near_edited"] < 0.6 for k in range(len(texts)))
