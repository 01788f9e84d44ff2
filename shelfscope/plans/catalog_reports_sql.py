"""Reference SQL (DuckDB dialect) for the whole-catalog reports."""

from __future__ import annotations

from shelfscope.plans.triage_sql import FULL_TRIAGE_CTE, HITS_CTE, NORMALIZED_CTE, _strip

_FIRST = """first_rows AS (
  SELECT *, CASE WHEN json_valid(card_data) AND json_type(card_data::JSON) = 'OBJECT'
                 THEN card_data::JSON END AS card
  FROM hub_datasets QUALIFY row_number() OVER (PARTITION BY id ORDER BY catalog_pos) = 1
)"""


def _values(key: str) -> str:
    p = f"'$.{key}'"
    return (f"CASE json_type(card, {p}) WHEN 'ARRAY' THEN list_distinct(list_filter(list_transform("
            f"json_extract(card, '$.{key}[*]'), lambda v: json_extract_string(v, '$')), "
            f"lambda v: v IS NOT NULL)) WHEN 'VARCHAR' THEN [json_extract_string(card, {p})] "
            f"ELSE []::VARCHAR[] END")


DECISION_SUMMARY_SQL = f"""WITH {FULL_TRIAGE_CTE}
SELECT category, decision, count(*)::BIGINT AS datasets, sum(downloads)::BIGINT AS total_downloads,
       avg(overall_score) AS avg_overall_score, max(overall_score) AS max_overall_score
FROM triaged GROUP BY ALL"""

LICENCE_COUNTS_SQL = f"""WITH {NORMALIZED_CTE},
first_listed AS (SELECT * FROM normalized
                 QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY catalog_pos) = 1)
SELECT licence, count(*)::BIGINT AS datasets,
       count(*)::DOUBLE / (SELECT count(*) FROM first_listed) AS share
FROM first_listed GROUP BY licence"""

LANGUAGE_COUNTS_SQL = f"""WITH {_FIRST},
v AS (SELECT id, unnest({_values('language')}) AS language FROM first_rows)
SELECT language, count(*)::BIGINT AS datasets FROM v GROUP BY language"""

TASK_CATEGORY_COUNTS_SQL = f"""WITH {_FIRST},
v AS (SELECT id, gated, unnest({_values('task_categories')}) AS task_category FROM first_rows)
SELECT task_category, count(*)::BIGINT AS datasets,
       sum(CASE WHEN gated IS NULL OR lower(gated) IN ('', 'false') THEN 0 ELSE 1 END)::BIGINT
         AS gated_datasets
FROM v GROUP BY task_category"""

TAG_COUNTS_SQL = f"""WITH {_FIRST},
v AS (SELECT id, coalesce(downloads, 0) AS downloads,
             unnest(list_distinct(list_filter(list_transform(coalesce(tags, []), lambda t: {_strip('t')}),
                                              lambda t: t IS NOT NULL AND t <> ''))) AS tag
      FROM first_rows)
SELECT tag, count(*)::BIGINT AS datasets, sum(downloads)::BIGINT AS total_downloads
FROM v GROUP BY tag"""

AUTHOR_SUMMARY_SQL = f"""WITH {FULL_TRIAGE_CTE}
SELECT split_part(dataset_id, '/', 1) AS owner, count(*)::BIGINT AS datasets,
       sum(downloads)::BIGINT AS total_downloads, sum(likes)::BIGINT AS total_likes,
       sum(CASE WHEN decision = 'strong candidate' THEN 1 ELSE 0 END)::BIGINT AS strong_candidates,
       max(overall_score) AS best_overall_score
FROM triaged GROUP BY ALL"""

ACCESS_SUMMARY_SQL = """SELECT gated,
  CASE WHEN gated IS NULL OR lower(gated) IN ('', 'false') THEN 'public' ELSE 'gated' END AS access,
  count(*)::BIGINT AS rows
FROM hub_datasets GROUP BY gated"""

CATALOG_DUPLICATE_IDS_SQL = """SELECT id, count(*)::BIGINT AS copies, min(catalog_pos) AS first_pos,
  max(catalog_pos) AS last_pos,
  count(DISTINCT (author, description, tags, downloads, likes, gated, card_data, created_at,
                  last_modified)) = 1 AS identical
FROM hub_datasets GROUP BY id HAVING count(*) > 1"""

TERM_OVERLAP_SQL = f"""WITH {HITS_CTE},
d AS (SELECT DISTINCT term_ord, dataset_id FROM hits),
n AS (SELECT term_ord, count(*) AS hits FROM d GROUP BY term_ord)
SELECT a.term_ord AS term_ord_a, b.term_ord AS term_ord_b, count(*)::BIGINT AS shared,
       any_value(na.hits)::BIGINT AS hits_a, any_value(nb.hits)::BIGINT AS hits_b
FROM d a JOIN d b ON a.dataset_id = b.dataset_id AND a.term_ord < b.term_ord
JOIN n na ON na.term_ord = a.term_ord JOIN n nb ON nb.term_ord = b.term_ord
GROUP BY a.term_ord, b.term_ord"""

CATALOG_CARD_KEYS_SQL = f"""WITH {_FIRST},
k AS (SELECT DISTINCT id, unnest(json_keys(card)) AS key FROM first_rows WHERE card IS NOT NULL)
SELECT key, count(*)::BIGINT AS datasets, key IN ('license', 'language', 'task_categories') AS read_by_triage
FROM k GROUP BY key"""
