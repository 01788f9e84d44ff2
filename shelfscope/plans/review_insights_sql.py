"""Reference SQL (DuckDB dialect) for the combined review reports and the ranked catalog search."""

from __future__ import annotations

from shelfscope.plans.reviews_sql import REVIEW_LOAD_CTE, REVIEW_TERM_COUNTS_SQL, _grams, _grouped, _strip, _words
from shelfscope.plans.triage_sql import DATASET_SHORTLIST_SQL, FULL_CATALOG_TRIAGE_SQL, SEARCH_HITS_SQL

CATEGORY_MONTHLY_REPORT_SQL = f"""WITH {REVIEW_LOAD_CTE}, {_grouped('clean', 'grp')},
r AS (SELECT *, lower({_strip('product_category')}) AS category,
             date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month
      FROM grp WHERE created_at IS NOT NULL AND {_strip('product_category')} <> ''),
tok AS (SELECT category, month, {_words('text')} AS w FROM r WHERE sentiment_group = 'negative'),
phrase AS (SELECT category, month, unnest({_grams('w', 2)}) AS term FROM tok),
complaint AS (SELECT category, month, term FROM (SELECT category, month, term, count(*) AS c FROM phrase GROUP BY ALL)
              QUALIFY row_number() OVER (PARTITION BY category, month ORDER BY c DESC, term) = 1),
leader AS (SELECT category, month, product_id
           FROM (SELECT category, month, product_id, count(*) AS c FROM r WHERE product_id IS NOT NULL GROUP BY ALL)
           QUALIFY row_number() OVER (PARTITION BY category, month ORDER BY c DESC, product_id) = 1),
m AS (SELECT category, month, count(*) AS reviews, count(DISTINCT product_id) AS products, avg(stars) AS avg_stars,
             avg(CASE WHEN sentiment_group = 'negative' THEN 1.0 ELSE 0.0 END) AS negative_share
      FROM r GROUP BY ALL)
SELECT m.category, m.month, m.reviews, m.products, m.avg_stars, m.negative_share,
       coalesce(p.reviews, 0) AS previous_reviews, p.avg_stars AS previous_avg_stars,
       leader.product_id AS leading_product, complaint.term AS top_complaint
FROM m LEFT JOIN m AS p ON p.category = m.category AND p.month + INTERVAL 1 MONTH = m.month
LEFT JOIN leader ON leader.category = m.category AND leader.month = m.month
LEFT JOIN complaint ON complaint.category = m.category AND complaint.month = m.month"""

REVIEW_DISTINCTIVE_TERMS_SQL = f"""WITH counts AS ({REVIEW_TERM_COUNTS_SQL}),
t AS (SELECT dataset_id, ngram_size, term,
             coalesce(sum(count) FILTER (sentiment_group = 'negative'), 0)::BIGINT AS a,
             coalesce(sum(count) FILTER (sentiment_group = 'positive'), 0)::BIGINT AS b
      FROM counts WHERE sentiment_group IN ('negative', 'positive') GROUP BY ALL),
s AS (SELECT *, sum(a) OVER w AS na, sum(b) OVER w AS nb FROM t WINDOW w AS (PARTITION BY dataset_id, ngram_size)),
e AS (SELECT *, na * (a + b) / (na + nb)::DOUBLE AS ea, nb * (a + b) / (na + nb)::DOUBLE AS eb
      FROM s WHERE na > 0 AND nb > 0),
scored AS (SELECT *, round(2 * (CASE WHEN a > 0 THEN a * ln(a / ea) ELSE 0 END
                                + CASE WHEN b > 0 THEN b * ln(b / eb) ELSE 0 END), 6) AS score,
                  CASE WHEN a * nb > b * na THEN 'negative' WHEN a * nb < b * na THEN 'positive' END AS side FROM e)
SELECT dataset_id, side AS sentiment_group, ngram_size,
       row_number() OVER (PARTITION BY dataset_id, side, ngram_size ORDER BY score DESC, term)::INTEGER AS rank,
       term, score, a AS negative_count, b AS positive_count
FROM scored WHERE side IS NOT NULL QUALIFY rank <= 30"""

CATALOG_TEXT_SEARCH_SQL = f"""WITH hits AS ({SEARCH_HITS_SQL}),
doc AS (SELECT id, catalog_pos, regexp_extract_all(lower(concat_ws(' ', id, description,
                 array_to_string(tags, ' '))), '[a-z0-9]+') AS w
        FROM hub_datasets QUALIFY row_number() OVER (PARTITION BY id ORDER BY catalog_pos) = 1),
whole AS (SELECT count(*) AS docs, avg(len(w)) AS mean FROM doc),
occ AS (SELECT id, catalog_pos, len(w) AS length, unnest(w) AS word FROM doc),
tf AS (SELECT id, catalog_pos, length, word, count(*) AS f FROM occ GROUP BY ALL),
df AS (SELECT word, count(*) AS n FROM tf GROUP BY word),
t AS (SELECT term_ord, term, hit_limit,
             unnest(list_distinct(regexp_extract_all(lower(term), '[a-z0-9]+'))) AS word FROM search_terms),
s AS (SELECT term_ord, term, hit_limit, id, catalog_pos,
             round(sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
      FROM t JOIN tf USING (word) JOIN df USING (word), whole GROUP BY ALL)
SELECT term_ord, term, row_number() OVER (PARTITION BY term_ord ORDER BY score DESC, catalog_pos)::INTEGER AS rank,
       id AS dataset_id, score,
       EXISTS (SELECT 1 FROM hits WHERE hits.term_ord = s.term_ord AND hits.dataset_id = s.id) AS found_by_id
FROM s QUALIFY rank <= hit_limit"""

REVIEWER_RETENTION_SQL = f"""WITH {REVIEW_LOAD_CTE},
m AS (SELECT DISTINCT reviewer_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month
      FROM clean WHERE reviewer_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY reviewer_id) AS cohort_month FROM m),
c AS (SELECT cohort_month, count(DISTINCT reviewer_id) AS new_reviewers FROM f GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later, new_reviewers,
       count(*) AS active_reviewers, count(*) / new_reviewers AS share
FROM f JOIN c USING (cohort_month) GROUP BY cohort_month, month, new_reviewers"""

DATASET_ALTERNATIVES_SQL = f"""WITH shortlist AS ({DATASET_SHORTLIST_SQL}), triage AS ({FULL_CATALOG_TRIAGE_SQL}),
w AS (SELECT id, unnest(list_distinct(regexp_extract_all(lower(concat_ws(' ', id, description,
             array_to_string(tags, ' '))), '[a-z0-9]+'))) AS word
      FROM (SELECT * FROM hub_datasets QUALIFY row_number() OVER (PARTITION BY id ORDER BY catalog_pos) = 1)),
weight AS (SELECT word, ln((SELECT count(DISTINCT id) FROM hub_datasets) / count(*)) ^ 2 AS v FROM w GROUP BY word),
size AS (SELECT id, sum(v) AS total FROM w JOIN weight USING (word) GROUP BY id),
s AS (SELECT a.id AS dataset_id, b.id AS alternative_id, round(sum(v) / sqrt(any_value(x.total) * any_value(y.total)), 6) AS similarity
      FROM w AS a JOIN w AS b USING (word) JOIN weight USING (word) JOIN size AS x ON x.id = a.id JOIN size AS y ON y.id = b.id
      WHERE a.id IN (SELECT dataset_id FROM shortlist WHERE decision IN ('check access', 'check licence'))
        AND b.id IN (SELECT dataset_id FROM triage WHERE access = 'public' AND licence <> '')
      GROUP BY ALL)
SELECT s.dataset_id, row_number() OVER (PARTITION BY s.dataset_id ORDER BY similarity DESC, catalog_pos)::INTEGER AS rank,
       alternative_id, similarity, decision
FROM s JOIN triage ON triage.dataset_id = alternative_id WHERE similarity > 0 QUALIFY rank <= 5"""
