"""Reference SQL (DuckDB dialect) stating what the rule and profile queries return.

Each constant is a single SELECT over tables registered under their own names.  They are
written independently of the Spark plans (plain string functions, CASE and list functions)
and serve as exact oracles in the tests.  The keyword lists come from the taxonomy module so
that both sides label with the same configuration.
"""

from __future__ import annotations

from lodgetext.taxonomy import (
    IGNORE_TERMS,
    LEGACY_ROOMS,
    PROFILE_KEYWORDS,
    ROOMS,
    Taxonomy,
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def norm_sql(col: str) -> str:
    """N(text) in DuckDB: 'ß' is spelled out first because DuckDB upper-cases it to 'ẞ'."""
    return (
        "strip_accents(trim(regexp_replace(upper(replace(coalesce(" + col + ", ''), 'ß', 'ss')),"
        " '[^\\p{L}\\p{N}_]+', ' ', 'g')))"
    )


def stripped_sql(norm: str) -> str:
    out = norm
    for t in IGNORE_TERMS:
        out = f"replace({out}, {_q(t)}, '')"
    return out


def scores_sql(text: str, taxonomy: Taxonomy = ROOMS) -> str:
    parts = []
    for kws in taxonomy.keywords:
        parts.append("(" + " + ".join(f"contains({text}, {_q(k)})::INT" for k in kws) + ")")
    return "[" + ", ".join(parts) + "]"


def weighted_scores_sql(norm: str, taxonomy: Taxonomy = ROOMS) -> str:
    raw = []
    for kws in taxonomy.keywords:
        raw.append("(" + " + ".join(
            f"(CASE WHEN contains(' ' || {norm} || ' ', {_q(' ' + k + ' ')}) THEN 2 "
            f"WHEN contains({norm}, {_q(k)}) THEN 1 ELSE 0 END)" for k in kws) + ")")
    boosted = list(raw)
    for target, partner in taxonomy.boosts:
        boosted[target] = (f"({raw[target]} + CASE WHEN {raw[target]} > 0 AND {raw[partner]} > 0"
                           " THEN 1 ELSE 0 END)")
    return "[" + ", ".join(boosted) + "]"


def best_sql(scores: str, taxonomy: Taxonomy = ROOMS) -> str:
    return (f"(CASE WHEN list_max({scores}) > 0 THEN list_position({scores}, list_max({scores}))"
            f" - 1 ELSE {taxonomy.default_id} END)::INT")


def name_sql(cat_id: str, taxonomy: Taxonomy = ROOMS) -> str:
    names = "[" + ", ".join(_q(c) for c in taxonomy.categories) + "]"
    return f"{names}[{cat_id} + 1]"


def rule_id_sql(text_col: str, taxonomy: Taxonomy = ROOMS) -> str:
    return best_sql(scores_sql(stripped_sql(norm_sql(text_col)), taxonomy), taxonomy)


RULE_BASE_SQL = f"""
  SELECT offer_id, nombre, {norm_sql('nombre')} AS n,
         {scores_sql(stripped_sql(norm_sql('nombre')))} AS sc
  FROM room_offers
"""

CATEGORY_RATE_SUMMARY_SQL = f"""
WITH b AS ({RULE_BASE_SQL}), l AS (
  SELECT {best_sql('sc')} AS category_id,
         (contains(n, 'NONREFUNDABLE') OR contains(n, 'NO REEMBOLSABLE'))::INT AS nr FROM b)
SELECT category_id, {name_sql('category_id')} AS category, count(*)::BIGINT AS offers,
       sum(nr)::BIGINT AS nonrefundable, sum(nr) / count(*) AS nonrefundable_share
FROM l GROUP BY category_id
"""

NORMALIZE_TEXT_SQL = f"""
SELECT offer_id, {norm_sql('nombre')} AS norm_text, nombre IS NULL AS text_error
FROM room_offers
"""

STRIP_TERMS_SQL = f"""
SELECT offer_id, {stripped_sql(norm_sql('nombre'))} AS stripped FROM room_offers
"""

RULE_CLASSIFY_SQL = f"""
WITH b AS ({RULE_BASE_SQL})
SELECT offer_id, {best_sql('sc')} AS category_id, {name_sql(best_sql('sc'))} AS category FROM b
"""

RULE_CLASSIFY_LEGACY_SQL = f"""
WITH b AS (SELECT offer_id, {scores_sql(stripped_sql(norm_sql('nombre')), LEGACY_ROOMS)} AS sc
           FROM room_offers)
SELECT offer_id, {best_sql('sc', LEGACY_ROOMS)} AS category_id,
       {name_sql(best_sql('sc', LEGACY_ROOMS), LEGACY_ROOMS)} AS category FROM b
"""

RULE_CLASSIFY_WEIGHTED_SQL = f"""
WITH b AS (SELECT offer_id, {weighted_scores_sql(norm_sql('nombre'))} AS sc FROM room_offers)
SELECT offer_id, {best_sql('sc')} AS category_id, {name_sql(best_sql('sc'))} AS category FROM b
"""

RULE_SET_AGREEMENT_SQL = f"""
WITH b AS (
  SELECT {rule_id_sql('nombre')} AS rule_id,
         {best_sql(weighted_scores_sql(norm_sql('nombre')))} AS weighted_id
  FROM room_offers)
SELECT rule_id, {name_sql('rule_id')} AS rule_category, weighted_id,
       {name_sql('weighted_id')} AS weighted_category, count(*)::BIGINT AS rows,
       rule_id = weighted_id AS same
FROM b GROUP BY rule_id, weighted_id
"""

_NAMES_LIST = "[" + ", ".join(_q(c) for c in ROOMS.categories) + "]"

AMBIGUOUS_OFFERS_SQL = f"""
WITH b AS ({RULE_BASE_SQL})
SELECT offer_id, nombre,
       list_filter(list_transform(range(14), lambda i: CASE WHEN sc[i + 1] > 0
                   THEN {_NAMES_LIST}[i + 1] END), lambda x: x IS NOT NULL) AS matched,
       {best_sql('sc')} AS category_id, {name_sql(best_sql('sc'))} AS category
FROM b WHERE len(list_filter(sc, lambda x: x > 0)) >= 2
"""

UNMATCHED_OFFERS_SQL = f"""
WITH b AS ({RULE_BASE_SQL})
SELECT offer_id, nombre, n AS norm_text FROM b WHERE list_max(sc) = 0
"""

_FLAGS = ",\n  ".join(
    "(" + " OR ".join(f"contains(n, {_q(k)})" for k in kws) + f")::INT AS {name}"
    for name, kws in zip(ROOMS.flag_names(), ROOMS.keywords)
)

LABEL_OFFERS_SQL = f"""
WITH b AS ({RULE_BASE_SQL}), r AS (SELECT o.offer_id, o.id, b.nombre, b.n, b.sc
                               FROM b JOIN room_offers o USING (offer_id))
SELECT offer_id, id, nombre, {best_sql('sc')} AS category_id, {name_sql(best_sql('sc'))} AS category,
  length(coalesce(nombre, ''))::INT AS text_length,
  (CASE WHEN n = '' THEN 0 ELSE len(string_split(n, ' ')) END)::INT AS word_count,
  (contains(n, 'KING') OR contains(n, 'QUEEN') OR contains(n, 'TWIN') OR contains(n, 'DOUBLE')
   OR contains(n, 'SINGLE'))::INT AS has_bed_info,
  (contains(n, 'NONREFUNDABLE') OR contains(n, 'NO REEMBOLSABLE'))::INT AS has_rate_info,
  {_FLAGS}
FROM r
"""

TEXT_FREQUENCY_SQL = f"""
WITH b AS (SELECT {norm_sql('nombre')} AS norm_text, id_agencia FROM room_offers)
SELECT norm_text, count(*)::BIGINT AS rows, count(DISTINCT id_agencia)::BIGINT AS agencies,
       {best_sql(scores_sql(stripped_sql('norm_text')))} AS category_id,
       {name_sql(best_sql(scores_sql(stripped_sql('norm_text'))))} AS category
FROM b GROUP BY norm_text
"""

AGENCY_CATEGORY_MIX_SQL = f"""
WITH b AS (SELECT id_agencia, {rule_id_sql('nombre')} AS category_id FROM room_offers),
c AS (SELECT id_agencia, category_id, count(*) AS rows FROM b GROUP BY ALL)
SELECT id_agencia, category_id, {name_sql('category_id')} AS category, rows::BIGINT AS rows,
       rows / sum(rows) OVER (PARTITION BY id_agencia) AS share
FROM c
"""

# Profile expressions on the raw text (null counts as '').
_UP = "upper(replace(coalesce(nombre, ''), 'ß', 'ss'))"
_LANG = ("CASE WHEN " + " OR ".join(
    f"contains(lower(coalesce(nombre, '')), {_q(w)})"
    for w in ("días", "noches", "reembolsable", "empaquetada")) +
    " THEN 'Spanish' ELSE 'English' END")
_KEYWORDS = ("coalesce(nullif(list_filter([" + ", ".join(
    f"CASE WHEN contains({_UP}, {_q(k)}) THEN {_q(k)} END" for k in PROFILE_KEYWORDS) +
    "], lambda x: x IS NOT NULL), []), ['UNKNOWN'])")
_WS = "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_BED = f"regexp_matches({_UP}, '(KING|QUEEN|TWIN|DOUBLE|SINGLE){_WS}')"
_RATE = f"(contains({_UP}, 'NONREFUNDABLE') OR contains({_UP}, 'NO REEMBOLSABLE'))"

PROFILE_OFFERS_SQL = f"""
SELECT offer_id, id, nombre, {_LANG} AS language, {_KEYWORDS} AS keywords,
       length(coalesce(nombre, ''))::INT AS desc_length, {_RATE} AS has_rate_info,
       {_BED} AS has_bed_info
FROM room_offers
"""

LANGUAGE_DISTRIBUTION_SQL = f"""
SELECT {_LANG} AS language, count(*)::BIGINT AS rows FROM room_offers GROUP BY 1
"""

KEYWORD_DISTRIBUTION_SQL = f"""
SELECT keyword, count(*)::BIGINT AS rows
FROM (SELECT unnest({_KEYWORDS}) AS keyword FROM room_offers) GROUP BY keyword
"""

LENGTH_STATS_SQL = """
WITH l AS (SELECT length(coalesce(nombre, ''))::DOUBLE AS x FROM room_offers)
SELECT count(*)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l
"""

FLAG_RATES_SQL = f"""
WITH f AS (SELECT {_RATE} AS r, {_BED} AS b FROM room_offers)
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE r)::BIGINT AS rate_rows,
       count(*) FILTER (WHERE r) * 100.0 / count(*) AS rate_pct,
       count(*) FILTER (WHERE b)::BIGINT AS bed_rows,
       count(*) FILTER (WHERE b) * 100.0 / count(*) AS bed_pct
FROM f
"""

PREVIEW_SQL = "SELECT * FROM room_offers ORDER BY offer_id LIMIT 5"

_EXCLUDED = ("coalesce(NOT contains(upper(products), 'ROOM') OR "
             "contains(upper(products), 'NO ROOM'), false)")

AGENCY_OFFER_COUNTS_SQL = f"""
WITH c AS (SELECT id_agencia, count(*) AS offers FROM room_offers GROUP BY id_agencia)
SELECT coalesce(a.id_agencia, c.id_agencia) AS id_agencia, a.agency_name, a.products,
       coalesce(c.offers, 0)::BIGINT AS offers, {_EXCLUDED} AS excluded
FROM agencies a FULL OUTER JOIN c ON a.id_agencia = c.id_agencia
"""

CLEAN_SUPPLIER_OFFERS_SQL = f"""
SELECT o.* FROM room_offers o
WHERE o.id_agencia NOT IN (SELECT id_agencia FROM agencies WHERE {_EXCLUDED})
"""

DEDUPE_OFFERS_SQL = """
SELECT offer_id, id, id_agencia, hotel_code, nombre, source_time, loaded_at, copies FROM (
  SELECT *, count(*) OVER w AS copies,
         row_number() OVER (w ORDER BY loaded_at, offer_id) AS rn
  FROM room_offers
  WINDOW w AS (PARTITION BY id, id_agencia, hotel_code, nombre, source_time))
WHERE rn = 1
"""

_AUDIT_BASE = f"""
  SELECT audit_id, id, nombre, {rule_id_sql('nombre')} AS category_id, category_real
  FROM audited_offers
"""

AUDIT_OFFERS_RULES_SQL = f"""
WITH b AS ({_AUDIT_BASE})
SELECT audit_id, id, nombre, category_id, {name_sql('category_id')} AS category, category_real,
       coalesce(upper(category_real) = {name_sql('category_id')}, false) AS correct
FROM b
"""

AUDIT_SUMMARY_SQL = f"""
WITH a AS ({AUDIT_OFFERS_RULES_SQL})
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE correct)::BIGINT AS correct,
       count(*) FILTER (WHERE NOT correct)::BIGINT AS wrong,
       count(*) FILTER (WHERE correct) * 100.0 / nullif(count(*), 0) AS correct_pct,
       count(*) FILTER (WHERE NOT correct) * 100.0 / nullif(count(*), 0) AS wrong_pct
FROM a
"""

AUDIT_ERRORS_SQL = f"""
WITH a AS ({AUDIT_OFFERS_RULES_SQL})
SELECT audit_id, id, nombre, category_id, category, category_real FROM a WHERE NOT correct
"""

_PAIRS = f"""
  SELECT list_position({_NAMES_LIST}, upper(category_real)) - 1 AS truth,
         {rule_id_sql('nombre')} AS pred
  FROM audited_offers
  WHERE list_position({_NAMES_LIST}, upper(category_real)) > 0
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({_PAIRS}),
cls AS (SELECT truth AS c FROM p UNION SELECT pred FROM p),
cnt AS (SELECT truth, pred, count(*) AS rows FROM p GROUP BY ALL)
SELECT t.c::INT AS truth_id, {name_sql('t.c')} AS truth, q.c::INT AS pred_id,
       {name_sql('q.c')} AS pred, coalesce(cnt.rows, 0)::BIGINT AS rows
FROM cls t CROSS JOIN cls q LEFT JOIN cnt ON cnt.truth = t.c AND cnt.pred = q.c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH p AS ({_PAIRS}),
cls AS (SELECT truth AS c FROM p UNION SELECT pred FROM p),
per AS (
  SELECT c, (SELECT count(*) FROM p WHERE truth = c) AS support,
            (SELECT count(*) FROM p WHERE pred = c) AS predicted,
            (SELECT count(*) FROM p WHERE pred = c AND truth = c) AS tp
  FROM cls),
m AS (
  SELECT c, support, tp,
         coalesce(tp / nullif(predicted, 0), 0.0) AS precision,
         coalesce(tp / nullif(support, 0), 0.0) AS recall FROM per),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1
      FROM m)
SELECT {name_sql('c')} AS label, c::INT AS class_id, precision, recall, f1,
       support::BIGINT AS support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT FROM f
UNION ALL
SELECT 'macro avg', NULL, avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f
UNION ALL
SELECT 'weighted avg', NULL, sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
       sum(support)::BIGINT FROM f
"""

RULE_MODEL_AGREEMENT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM class_scores),
m AS (
  SELECT offer_id, model,
         CASE WHEN probability IS NOT NULL AND len(probability) > 0
                   AND list_max(probability) IS NOT NULL
              THEN list_position(probability, list_max(probability)) - 1
              WHEN margins IS NOT NULL AND len(margins) > 0 AND list_max(margins) IS NOT NULL
              THEN list_position(margins, list_max(margins)) - 1 END AS model_id,
         (probability IS NOT NULL AND len(probability) > 0)
           OR (margins IS NOT NULL AND len(margins) > 0) AS has_score
  FROM s),
r AS (SELECT offer_id, {rule_id_sql('nombre')} AS rule_id FROM room_offers)
SELECT model, rule_id, model_id::INT AS model_id, count(*)::BIGINT AS rows,
       rule_id = model_id AS agree
FROM m JOIN r USING (offer_id) WHERE has_score GROUP BY ALL
"""

CLUSTER_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT run_id, offer_id, cluster FROM cluster_assignments)
SELECT run_id, count(DISTINCT offer_id)::BIGINT AS offers,
       count(DISTINCT cluster) FILTER (WHERE cluster <> -1)::INT AS clusters,
       count(DISTINCT offer_id) FILTER (WHERE cluster = -1)::BIGINT AS noise,
       count(DISTINCT offer_id) FILTER (WHERE cluster = -1) / count(DISTINCT offer_id)
         AS noise_share
FROM a GROUP BY run_id
"""

CLUSTER_SIZES_SQL = """
SELECT run_id, cluster, count(DISTINCT offer_id)::BIGINT AS offers
FROM cluster_assignments GROUP BY run_id, cluster
"""

ATTACH_CLUSTERS_SQL = """
SELECT o.offer_id, o.nombre, a.cluster
FROM room_offers o
LEFT JOIN (SELECT DISTINCT offer_id, cluster FROM cluster_assignments WHERE run_id = 1) a
  USING (offer_id)
"""

INSPECT_CLUSTERS_SQL = """
WITH a AS (SELECT DISTINCT run_id, offer_id, cluster FROM cluster_assignments),
s AS (SELECT run_id, cluster, count(*) AS size FROM a GROUP BY ALL),
e AS (SELECT run_id, cluster, list(nombre ORDER BY offer_id) AS examples FROM (
        SELECT a.run_id, a.cluster, a.offer_id, o.nombre,
               row_number() OVER (PARTITION BY a.run_id, a.cluster ORDER BY a.offer_id) AS rn
        FROM a JOIN room_offers o USING (offer_id)) WHERE rn <= 10 GROUP BY ALL)
SELECT s.run_id, s.cluster, s.size::BIGINT AS size,
       coalesce(e.examples, []::VARCHAR[]) AS examples
FROM s LEFT JOIN e USING (run_id, cluster)
"""

BUILD_CLUSTER_TRAINING_SET_SQL = f"""
WITH latest AS (
  SELECT run_id, cluster, arg_max_null(category, reviewed_at) AS category
  FROM cluster_names GROUP BY run_id, cluster),
named AS (
  SELECT run_id, cluster,
         list_position({_NAMES_LIST}, upper(trim(category))) - 1 AS category_id
  FROM latest WHERE list_position({_NAMES_LIST}, upper(trim(category))) > 0),
a AS (SELECT DISTINCT run_id, offer_id, cluster FROM cluster_assignments)
SELECT a.run_id, a.offer_id, a.cluster, o.nombre, n.category_id::INT AS category_id,
       {name_sql('n.category_id')} AS category
FROM a JOIN named n USING (run_id, cluster) JOIN room_offers o USING (offer_id)
"""

_TERMS = """
  SELECT offer_id, tok || CASE WHEN len(tok) > 1 THEN
           list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1])
         ELSE []::VARCHAR[] END AS terms
  FROM (SELECT offer_id,
               regexp_extract_all(lower(coalesce(nombre, '')), '[\\p{L}\\p{N}_]{2,}') AS tok
        FROM room_offers)
"""

NGRAM_TERMS_SQL = f"SELECT offer_id, terms FROM ({_TERMS})"

_TERM_COUNTS = f"""
  SELECT term, count(*) AS count, count(DISTINCT offer_id) AS docs
  FROM (SELECT offer_id, unnest(terms) AS term FROM ({_TERMS})) GROUP BY term
"""

VOCABULARY_SQL = f"""
SELECT term, count::BIGINT AS count, docs::BIGINT AS docs,
       row_number() OVER (ORDER BY count DESC, term)::INT AS rank
FROM ({_TERM_COUNTS}) ORDER BY count DESC, term LIMIT 5000
"""

TFIDF_SQL = f"""
WITH v AS ({VOCABULARY_SQL}),
n AS (SELECT count(*) AS n FROM room_offers),
tf AS (SELECT offer_id, term, count(*) AS tf
       FROM (SELECT offer_id, unnest(terms) AS term FROM ({_TERMS})) GROUP BY ALL),
w AS (SELECT tf.offer_id, tf.term, tf.tf * (ln((n.n + 1.0) / (v.docs + 1.0)) + 1.0) AS w
      FROM tf JOIN v USING (term), n)
SELECT offer_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY offer_id)) AS weight FROM w
"""

STREAM_LABEL_FEED_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM offer_feed WHERE op = 'U')
SELECT msg_id, offer_id, id_agencia, event_time, {rule_id_sql('nombre')} AS category_id,
       {name_sql(rule_id_sql('nombre'))} AS category
FROM m
"""

STREAM_CATEGORY_COUNTS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM offer_feed WHERE op = 'U'),
l AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, id_agencia,
             {rule_id_sql('nombre')} AS category_id FROM m)
SELECT event_date, id_agencia, category_id, {name_sql('category_id')} AS category,
       count(*)::BIGINT AS messages
FROM l GROUP BY ALL
"""

STREAM_CATALOG_UPSERT_SQL = f"""
WITH v AS (
  SELECT offer_id, id, id_agencia, nombre, source_time AS changed_at, 'load' AS source,
         false AS deleted, 0 AS feed, -1::BIGINT AS msg FROM room_offers
  UNION ALL
  SELECT offer_id, id, id_agencia, nombre, event_time, 'feed', op = 'D', 1, msg_id
  FROM (SELECT DISTINCT * FROM offer_feed)),
w AS (SELECT *, row_number() OVER (PARTITION BY offer_id
                                   ORDER BY changed_at DESC, feed DESC, msg DESC) AS rn FROM v)
SELECT offer_id, id, id_agencia, nombre, changed_at, source,
       {rule_id_sql('nombre')} AS category_id, {name_sql(rule_id_sql('nombre'))} AS category
FROM w WHERE rn = 1 AND NOT deleted
"""
