"""Reference SQL (DuckDB dialect) stating what the reports of ``plans.catalog`` return."""

from __future__ import annotations

from lodgetext.plans.reference_sql import RULE_BASE_SQL, UNMATCHED_OFFERS_SQL, best_sql, name_sql, norm_sql

SUPPLIER_WORDING_GAPS_SQL = f"""
WITH u AS ({UNMATCHED_OFFERS_SQL}),
w AS (SELECT id_agencia, unnest(list_distinct(string_split(norm_text, ' '))) AS word
      FROM u JOIN room_offers USING (offer_id) WHERE norm_text != '')
SELECT id_agencia, word, count(*) AS rows FROM w GROUP BY ALL
"""

PRICE_RULE_CONFLICTS_SQL = f"""
WITH o AS (SELECT offer_id, id_agencia, hotel_code, nombre FROM room_offers
           UNION ALL SELECT offer_id, id_agencia, hotel_code, nombre FROM rate_offers),
w AS (SELECT *, string_split({norm_sql('nombre')}, ' ') AS w FROM o),
r AS (SELECT *, list_filter(range(1, len(w) + 1), lambda i: w[i] IN ('REFUNDABLE', 'REEMBOLSABLE')) AS named FROM w),
n AS (SELECT *, list_filter(named, lambda i: coalesce(w[i - 1], '') IN ('NO', 'NON', 'NOT')) AS refused FROM r)
SELECT offer_id, id_agencia, hotel_code, nombre FROM n
WHERE len(named) > len(refused) AND (len(refused) > 0 OR len(list_filter(w, lambda x: contains(x, 'NONREFUNDABLE'))) > 0)
"""

SUGGEST_CLUSTER_NAMES_SQL = f"""
WITH b AS ({RULE_BASE_SQL}),
a AS (SELECT DISTINCT run_id, cluster, offer_id FROM cluster_assignments WHERE cluster != -1),
v AS (SELECT run_id, cluster, CASE WHEN list_max(sc) > 0 THEN {best_sql('sc')} END AS c, count(*) AS n
      FROM a JOIN b USING (offer_id) GROUP BY ALL),
s AS (SELECT run_id, cluster, sum(n)::BIGINT AS offers, coalesce(sum(n) FILTER (c IS NULL), 0)::BIGINT AS unmatched,
             arg_max(c, n * 100 - c) FILTER (c IS NOT NULL) AS category_id,
             coalesce(max(n) FILTER (c IS NOT NULL), 0)::BIGINT AS votes FROM v GROUP BY ALL),
r AS (SELECT DISTINCT ON (run_id, cluster) run_id, cluster, category AS reviewed FROM cluster_names
      ORDER BY run_id, cluster, reviewed_at DESC)
SELECT run_id, cluster, offers, unmatched, category_id, {name_sql('category_id')} AS category, votes, reviewed
FROM s LEFT JOIN r USING (run_id, cluster)
"""
