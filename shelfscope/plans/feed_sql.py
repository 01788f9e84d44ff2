"""Reference SQL (DuckDB dialect) for the change-feed queries."""

from __future__ import annotations

from shelfscope.plans.triage_sql import DATASET_SHORTLIST_SQL, _strip, shortlist_cte

_MESSAGES = f"""start AS (
  SELECT * FROM hub_datasets QUALIFY row_number() OVER (PARTITION BY id ORDER BY catalog_pos) = 1
),
m AS (
  SELECT * REPLACE (lower({_strip('op')}) AS op) FROM hub_updates
  QUALIFY row_number() OVER (PARTITION BY update_id) = 1
)"""

_STATE = ("description", "tags", "downloads", "likes", "gated", "card_data")

CATALOG_APPLY_UPDATES_SQL = f"""WITH {_MESSAGES},
w AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY dataset_id
                                                 ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT coalesce(s.id, w.dataset_id) AS dataset_id, s.catalog_pos, s.author,
  {", ".join(f"CASE WHEN w.op IS NOT NULL THEN w.{c} ELSE s.{c} END AS {c}" for c in _STATE)},
  coalesce(s.created_at, w.changed_at) AS created_at,
  CASE WHEN w.op IS NOT NULL THEN w.changed_at ELSE s.last_modified END AS last_modified
FROM start s FULL JOIN w ON s.id = w.dataset_id
WHERE coalesce(w.op, '') <> 'delete'"""

CATALOG_HISTORY_SQL = f"""WITH {_MESSAGES},
v AS (
  SELECT id AS dataset_id, last_modified AS valid_from, 0 AS kind, NULL::BIGINT AS update_id,
         false AS is_deleted, downloads, likes, gated FROM start
  UNION ALL
  SELECT m.dataset_id, m.changed_at, 1, m.update_id, m.op = 'delete',
         CASE WHEN m.op <> 'delete' THEN m.downloads END,
         CASE WHEN m.op <> 'delete' THEN m.likes END,
         CASE WHEN m.op <> 'delete' THEN m.gated END
  FROM m LEFT JOIN start s ON s.id = m.dataset_id
  WHERE s.id IS NULL OR m.changed_at >= s.last_modified
)
SELECT dataset_id, (row_number() OVER w)::INTEGER AS version, valid_from,
       lead(valid_from) OVER w AS valid_to, is_deleted, downloads, likes, gated
FROM v WINDOW w AS (PARTITION BY dataset_id ORDER BY valid_from, kind, update_id NULLS FIRST)"""

CATALOG_UPDATE_CONFLICTS_SQL = f"""WITH {_MESSAGES}
SELECT dataset_id, changed_at, count(*)::BIGINT AS updates, list_sort(list_distinct(list(op))) AS ops,
       max(update_id) AS winner_update_id
FROM m GROUP BY dataset_id, changed_at HAVING count(*) > 1"""

UPDATE_OUT_OF_ORDER_SQL = f"""WITH {_MESSAGES},
o AS (SELECT dataset_id, epoch_us(max(changed_at) OVER (PARTITION BY dataset_id
          ORDER BY arrived_at, update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        - epoch_us(changed_at) AS back FROM m)
SELECT dataset_id, count(*)::BIGINT AS messages,
       count(CASE WHEN back > 0 THEN 1 END)::BIGINT AS out_of_order,
       coalesce(max(CASE WHEN back > 0 THEN back END), 0) / 1000000.0 AS max_backstep_seconds
FROM o GROUP BY dataset_id"""

DOWNLOAD_GROWTH_SQL = f"""WITH {_MESSAGES},
l AS (SELECT dataset_id, downloads AS latest_downloads FROM m
      WHERE op = 'upsert' AND downloads IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT l.dataset_id, coalesce(s.downloads, 0) AS baseline_downloads, latest_downloads,
       latest_downloads - coalesce(s.downloads, 0) AS growth
FROM l LEFT JOIN start s ON s.id = l.dataset_id
ORDER BY growth DESC, dataset_id LIMIT 100"""

_CURRENT = f"""current_catalog AS (
  SELECT * EXCLUDE (dataset_id), dataset_id AS id FROM ({CATALOG_APPLY_UPDATES_SQL})
)"""

SHORTLIST_REFRESH_SQL = f"""WITH {_CURRENT},
{shortlist_cte('current_catalog', 'catalog_pos NULLS LAST, dataset_id', 'dataset_id')}
SELECT 'hugging face' AS source, term AS search_term, dataset_id, category, use_case,
  downloads, likes, relevance_score, metadata_quality_score, overall_score, decision_rank, decision,
  reason, access, licence, language, task_categories, tags, description, url
FROM triaged"""

SHORTLIST_DIFF_SQL = f"""WITH before AS ({DATASET_SHORTLIST_SQL}),
after AS ({SHORTLIST_REFRESH_SQL}),
both_sides AS (
  SELECT coalesce(b.dataset_id, a.dataset_id) AS dataset_id,
         CASE WHEN b.dataset_id IS NULL THEN 'added' WHEN a.dataset_id IS NULL THEN 'dropped'
              WHEN b.decision <> a.decision THEN 'decision'
              WHEN b.overall_score <> a.overall_score THEN 'score' END AS change,
         b.decision AS old_decision, a.decision AS new_decision,
         b.overall_score AS old_overall_score, a.overall_score AS new_overall_score
  FROM before b FULL JOIN after a ON a.dataset_id = b.dataset_id
)
SELECT * FROM both_sides WHERE change IS NOT NULL"""
