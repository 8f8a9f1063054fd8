import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lodgetext.llm.language_id import UNKNOWN, identify_languages, page_evidence, train_language_model

from .conftest import by_id


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(3)) == 0
    model = train_language_model(docs.where(~held_out))
    found = identify_languages(docs.where(held_out), model).withColumnRenamed("id", "doc_id").join(docs, "doc_id")
    right, total = found.agg(F.avg((F.col("language") == F.col("lang")).cast("double")), F.count("*")).first()
    assert total > 200 and right >= 0.97


def test_surroundings_decide_ambiguous_texts(spark):
    """Made-up texts: two languages with letters of their own, and one text that fits both."""
    rows = [(k, "aba aba abba" if k % 2 else "ozo zozo ozzo", "aa" if k % 2 else "zz", f"{'a' if k % 2 else 'z'}.example")
            for k in range(200)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string, host string"))
    doubtful = [(1000, "q", None, "a.example"), (1001, "q", None, "z.example"), (1002, "q", "zz-ZZ", None),
                (1003, "123 !", "zz", "z.example"), (1004, None, None, None)]
    docs = spark.createDataFrame(rows + doubtful, "doc_id long, text string, lang string, host string")
    found = by_id(identify_languages(docs, model, declared_col="lang", host_col="host"))
    assert [found[k]["language"] for k in range(1000, 1005)] == ["aa", "zz", "zz", UNKNOWN, UNKNOWN]
    assert [found[k]["accepted"] for k in (1, 1003, 1004)] == [True, False, False]


def test_page_evidence(spark):
    """A made-up page."""
    html = '<html class=x lang="de-AT"><script>var a="<p>"</script><!-- no --><p>Guten <b>Tag</b></p></html>'
    row = page_evidence(spark.createDataFrame([(html, "https://me@News.example.at:80/x?y"), (None, None)],
                                              "html string, url string")).first()
    assert row["text"].split() == ["Guten", "Tag"]
    assert (row["declared"], row["host"], row["site"], row["suffix"]) == ("de-AT", "news.example.at", "example.at", "at")


def test_odd_rows(odd_docs, no_docs, repeated_docs):
    empty = train_language_model(no_docs)
    assert {r["language"] for r in identify_languages(odd_docs, empty).collect()} == {UNKNOWN}
    model = train_language_model(odd_docs)
    for docs in (odd_docs, no_docs, repeated_docs):
        assert identify_languages(docs, model, declared_col="lang", host_col="source").count() == docs.count()


def test_every_label_is_learned(spark):
    """Made-up languages, each with a word of its own."""
    names = [a + b for a in "abcdefghijkl" for b in "mnopqrstuvw"]
    rows = [(k, f"{name}{name[::-1]}{name} " * 9, name) for k, name in enumerate(names * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs)
    assert model.languages == tuple(sorted(names))
    found = by_id(identify_languages(docs, model))
    assert [found[k]["language"] for k, _, _ in rows] == [name for _, _, name in rows]


def test_thousands_of_labels(spark):
    """4,000 made-up languages, each with a word of its own: more than a task holds at once."""
    letters = "bcdfghjklmnpqrstvwxz"
    names = [a + b + c for a in letters for b in letters for c in letters][:4000]
    rows = [(k, f"{name}{name[::-1]}{name} " * 9, name) for k, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs)
    assert len(model.languages) == 4000
    found = identify_languages(docs, model).join(docs, F.col("id") == F.col("doc_id"))
    assert found.where("language = lang").count() == 4000


def grams(text: str) -> list[int]:
    """Hashed letter trigrams of a text, one by one."""
    data = [b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in text.encode()]
    threes = [data[k:k + 3] for k in range(len(data) - 2)]
    return [((a << 16 | b << 8 | c) * 0x9E3779B1 % 2**32) >> 16 for a, b, c in threes if {a, b, c} != {32}]


def test_combined_probability(spark):
    """The posterior of each made-up page, computed again in plain Python."""
    samples = {"aa": "aba abba baab", "oo": "obo obbo boob", "mm": "abo obba boab"}
    rows = [(k, " ".join(samples[lang].split()[: 1 + k % 3]) + " ab" * (k % 4), lang if k % 5 else None,
             f"h{k % 4}.s{k % 2}.x" if k % 7 else None, f"s{k % 2}.x" if k % 7 else None, "xy"[k % 2])
            for k, lang in enumerate(list(samples) * 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string, site string, suffix string")
    model = train_language_model(docs)
    found = by_id(identify_languages(docs, model, "doc_id", "text", "lang", "host", "site", "suffix"))

    counts = {name: Counter(g for r in rows if r[2] == name for g in grams(r[1])) for name in samples}
    shares = {}
    for k, text, *_ in rows:
        logs = {n: sum(math.log((c[g] + 0.5) / (c.total() + 0.5 * 65537)) for g in grams(text)) for n, c in counts.items()}
        weights = {n: math.exp(x - max(logs.values())) for n, x in logs.items()}
        shares[k] = {n: w / sum(weights.values()) for n, w in weights.items()}
    usual = {n: (1 + sum(s[n] for s in shares.values())) / (len(samples) + len(rows)) for n in samples}
    seen = defaultdict(lambda: [0, Counter()])
    for k, _, *keys in rows:
        for place, key in enumerate(keys):
            seen[place, key][0] += 1
            seen[place, key][1].update(shares[k])
    for k, _, *keys in rows:
        def smooth(place, n, wider):
            size, sums = seen[place, keys[place]] if keys[place] else (0, Counter())
            return (sums[n] + 20 * wider) / (size + 20)
        weights = {n: shares[k][n] * smooth(1, n, smooth(2, n, usual[n])) * smooth(0, n, usual[n]) / usual[n]
                   * smooth(3, n, usual[n]) / usual[n] for n in samples}
        best = max(weights, key=weights.get)
        assert found[k]["confidence"] == pytest.approx(weights[best] / sum(weights.values()), rel=1e-4)
        assert found[k]["language"] == (best if found[k]["confidence"] >= 0.5 else UNKNOWN)
