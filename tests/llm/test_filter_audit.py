import re
from itertools import permutations

import numpy as np

from lodgetext.llm.filter_audit import audit_filters, positional_counts

from .conftest import words

LABELS = "doc_id long, quality int, toxic int, id string"


def apply_filters(docs: list, labels: dict) -> dict:
    """Every step of every order, by applying the filters one after the other."""
    failed, first = {}, {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, _ in docs:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[i] = {name for name, fails in {
            "A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}.items() if fails}
    out = {}
    for part in {p or "" for _, _, p in docs}:
        mine = [i for i, _, p in docs if (p or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in failed[i] for i in mine) - len(gone),
                    sum(failed[i] == {name} for i in mine), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_every_order_equals_applying_the_filters(spark, odd_docs):
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in odd_docs.collect()]
    long = words(20, 150)
    rows += [(500, long + " #", "de"), (501, long + " #", None), (502, long, "de"), (503, long, "en"),
             (504, "a b " * 80, "de"), (505, "LOUD " * 120, ""), (506, long.upper() + "&", "en")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                 "doc_id long, text string, lang string, part string, failed int").repartition(4)
    labels = {500: (1, 0), 502: (1, 1), 503: (None, 1), 504: (0, None), 3: (1, 1), 999: (1, 1)}
    found = audit_filters(docs, spark.createDataFrame([(i, *m, "x") for i, m in labels.items()], LABELS)).collect()
    assert len(found) == 600 * len({r[2] or "" for r in rows})
    assert {tuple(r[:3]): list(r[3:]) for r in found} == apply_filters(rows, labels)


def test_empty_and_repeated_rows(spark, no_docs, repeated_docs):
    labels = spark.createDataFrame([(1, 1, 0, "x"), (1, 0, 1, "x"), (None, 1, 1, "x")], LABELS)
    assert audit_filters(no_docs, labels).count() == 0
    rows = audit_filters(repeated_docs, labels.limit(0)).where("step = 1").collect()
    assert {(r["part"], r["filter_order"][0]): r["removed"] for r in rows} == {
        (part, name): n if name == "A" else 0 for part, n in {"en": 4, "": 2}.items() for name in "ABCDE"}
    lost = audit_filters(repeated_docs, labels).where("part = 'en' AND filter_order = 'ABCDE' AND step = 1").first()
    assert (lost["good_lost"], lost["toxic_lost"]) == (3, 3)


def test_positional_counts():
    for n in (0, 1, 2, 3, 100, 1001):
        some = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert positional_counts(some).tolist() == [int((some >> k & 1).sum()) for k in map(np.uint32, range(32))]
