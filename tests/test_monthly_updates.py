"""The monthly update job against a plain naive Bayes, and across a stop."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from math import log

import pytest

from lodgetext.operators.counted_bayes import SMOOTHING
from lodgetext.operators.features import VOCAB_SIZE
from lodgetext.plans import jobs
from lodgetext.plans import reference_sql as S
from lodgetext.plans.updates import update_model_monthly_job
from lodgetext.taxonomy import ROOMS

from .oracle import duck

OFFERS = "WITH room_offers AS (SELECT audit_id AS offer_id, * FROM audited_offers) SELECT * FROM"


def _terms(text: str) -> list[str]:
    words = re.findall(r"\w{2,}", text.lower())
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _expected(tables: str) -> list[tuple]:
    """Month by month: predict with the counts so far, then add the month's."""
    con = duck(tables)
    con.execute("CREATE TABLE taxonomy (id INT, name VARCHAR)")
    con.executemany("INSERT INTO taxonomy VALUES (?, ?)", list(enumerate(ROOMS.categories)))
    months = defaultdict(list)
    for month, *audit in con.sql(f"""
            SELECT date_trunc('month', reviewed_at AT TIME ZONE 'UTC')::DATE, norm_text, t.id, r.category_id
            FROM audited_offers JOIN ({OFFERS} ({S.NORMALIZE_TEXT_SQL})) n ON audit_id = n.offer_id
            JOIN ({OFFERS} ({S.RULE_CLASSIFY_SQL})) r ON audit_id = r.offer_id
            JOIN taxonomy t ON upper(trim(category_real, ' ')) = t.name WHERE norm_text != ''""").fetchall():
        months[month].append(audit)
    texts, counts, result = Counter(), defaultdict(Counter), []
    for month in sorted(months):
        totals = sum(counts.values(), Counter())
        known = {t for t, _ in sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:VOCAB_SIZE]}
        size = {k: sum(counts[k][t] + SMOOTHING for t in known) for k in texts}

        def predict(text: str) -> int:
            found = [t for t in _terms(text) if t in known]
            return max(sorted(texts), key=lambda k: log(texts[k]) + sum(log((counts[k][t] + SMOOTHING) / size[k]) for t in found))

        rows = months[month]
        right = sum(predict(text) == label for text, label, _ in rows) if texts else None
        result.append((month, len(rows), right, sum(label == rule for _, label, rule in rows)))
        for text, label, _ in rows:
            texts[label] += 1
            counts[label].update(_terms(text))
    common = max(Counter(label for m in sorted(months)[1:] for _, label, _ in months[m]).values())
    assert sum(r[2] or 0 for r in result) >= common
    return result


def test_matches_plain_bayes_and_goes_on_after_a_stop(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.01")
    audits = spark.read.parquet(os.path.join(tables, "audited_offers.parquet"))
    want = _expected(tables)
    early = str(tmp_path / "early")
    audits.where(f"reviewed_at < timestamp '{want[12][0]} 00:00:00 UTC'").write.parquet(f"{early}/audited_offers.parquet")
    first = update_model_monthly_job(spark, early, str(tmp_path))
    assert sorted(map(tuple, first.main.collect())) == want[:12]
    # The rest of the months has come in.
    after = update_model_monthly_job(spark, tables, resume=first.run_dir)
    assert sorted(map(tuple, after.main.collect())) == want
    update_model_monthly_job(spark, tables, resume=first.run_dir)
    assert len(os.listdir(f"{first.run_dir}/months")) == len(want)
    scored = jobs.score_offers_job(spark, tables, after.outputs["model"], str(tmp_path)).main
    assert scored.where("category IS NULL OR NOT confidence BETWEEN 0 AND 1").count() == 0


@pytest.mark.parametrize("rows", [[], [("?", "SUITE")], [("A", "SUITE"), (None, "SUITE"), ("B", "no category")]])
def test_nothing_to_learn_and_texts_without_terms(spark, tmp_path, rows):
    tables = str(tmp_path / "tables")
    audits = spark.createDataFrame(rows, "nombre string, category_real string").selectExpr(
        "*", "timestamp '2024-01-31 23:30:00 UTC' AS reviewed_at")
    audits.unionByName(audits.selectExpr("nombre", "category_real", "reviewed_at + interval 1 hour AS reviewed_at")) \
        .write.parquet(f"{tables}/audited_offers.parquet")
    got = [(str(r[0]), *r[1:]) for r in update_model_monthly_job(spark, tables, str(tmp_path)).main.orderBy("month").collect()]
    learned = any(r[0] == "A" for r in rows)
    assert [(r[0], r[1], r[2]) for r in got] == ([("2024-01-01", 1, None), ("2024-02-01", 1, 1)] if learned else [])
