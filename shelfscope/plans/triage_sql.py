"""Reference SQL (DuckDB dialect) for the triage queries.

Each constant states, independently of the Spark code, what one triage
query returns over the raw tables registered as views under their own
names. The tests run both and compare the results.
"""

from __future__ import annotations

# White space as Python's str.strip() sees it.
_WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^{_WS}+|{_WS}+\z', '', 'g')"


def _clean(x: str) -> str:
    return _strip(f"replace(coalesce({x}, ''), chr(10), ' ')")


def _shorten(x: str) -> str:
    c = _clean(x)
    return (f"CASE WHEN length({c}) <= 220 THEN {c} "
            f"ELSE {_strip(f'substr({c}, 1, 220)')} || '...' END")


def _join_list(x: str, n: int = 8) -> str:
    return (f"coalesce(array_to_string(list_transform(({x})[1:{n}], "
            f"lambda v: coalesce(v, 'None')), ', '), '')")


def _card(key: str) -> str:
    p = f"'$.{key}'"
    return (f"CASE WHEN json_type(card, {p}) IS NULL OR json_type(card, {p}) = 'NULL' THEN '' "
            f"WHEN json_type(card, {p}) = 'ARRAY' THEN array_to_string(list_transform("
            f"(json_extract(card, '$.{key}[*]'))[1:8], "
            f"lambda v: coalesce(json_extract_string(v, '$'), 'None')), ', ') "
            f"WHEN json_type(card, {p}) = 'VARCHAR' THEN json_extract_string(card, {p}) "
            f"ELSE json_extract(card, {p})::VARCHAR END")


# Catalog rows with the normalized shortlist fields.
def normalized_cte(source: str = "hub_datasets") -> str:
    return f"""
carded AS (
  SELECT *, CASE WHEN json_valid(card_data) AND json_type(card_data::JSON) = 'OBJECT'
                 THEN card_data::JSON END AS card
  FROM {source}
),
normalized AS (
  SELECT catalog_pos, id AS dataset_id,
         coalesce(downloads, 0)::BIGINT AS downloads,
         coalesce(likes, 0)::BIGINT AS likes,
         CASE WHEN gated IS NULL OR lower(gated) IN ('', 'false') THEN 'public' ELSE 'gated' END AS access,
         {_shorten('description')} AS description,
         {_join_list('tags')} AS tags,
         {_card('license')} AS licence,
         {_card('language')} AS language,
         {_card('task_categories')} AS task_categories,
         'https://huggingface.co/datasets/' || id AS url
  FROM carded
)"""


NORMALIZED_CTE = normalized_cte()


def _scored_cte(source: str, term: str) -> str:
    """Scores rows of ``source`` (normalized fields) under the term expression."""
    kw = "lower(dataset_id || ' ' || {t} || ' ' || description || ' ' || tags)".format(t=term)
    cat = "lower(dataset_id || ' ' || {t} || ' ' || description || ' ' || tags || ' ' || task_categories)".format(t=term)
    return f"""
kw_scored AS (
  SELECT *,
    (CASE WHEN contains({kw}, 'amazon') THEN 35 ELSE 0 END
   + CASE WHEN contains({kw}, 'review') THEN 35 ELSE 0 END
   + CASE WHEN contains({kw}, 'reviews') THEN 35 ELSE 0 END
   + CASE WHEN contains({kw}, 'product') THEN 30 ELSE 0 END
   + CASE WHEN contains({kw}, 'products') THEN 30 ELSE 0 END
   + CASE WHEN contains({kw}, 'ecommerce') THEN 30 ELSE 0 END
   + CASE WHEN contains({kw}, 'e-commerce') THEN 30 ELSE 0 END
   + CASE WHEN contains({kw}, 'shopping') THEN 25 ELSE 0 END
   + CASE WHEN contains({kw}, 'retail') THEN 25 ELSE 0 END
   + CASE WHEN contains({kw}, 'customer') THEN 20 ELSE 0 END
   + CASE WHEN contains({kw}, 'sentiment') THEN 20 ELSE 0 END
   + CASE WHEN contains({kw}, 'marketplace') THEN 20 ELSE 0 END
   + CASE WHEN contains({kw}, 'rating') THEN 15 ELSE 0 END
   + CASE WHEN contains({kw}, 'ratings') THEN 15 ELSE 0 END
   + CASE WHEN contains({kw}, 'consumer') THEN 15 ELSE 0 END
   + CASE WHEN contains({kw}, 'shopee') THEN 30 ELSE 0 END
   + CASE WHEN contains({kw}, 'audio') THEN -40 ELSE 0 END
   + CASE WHEN contains({kw}, 'image') THEN -25 ELSE 0 END
   + CASE WHEN contains({kw}, 'video') THEN -25 ELSE 0 END
   + CASE WHEN contains({kw}, 'chatbot') THEN -20 ELSE 0 END
   + CASE WHEN contains({kw}, 'faq') THEN -15 ELSE 0 END
   + CASE WHEN contains({kw}, 'games') THEN -15 ELSE 0 END
   + CASE WHEN contains({kw}, 'multilingual') THEN -10 ELSE 0 END)::INTEGER AS keyword_score,
    CASE WHEN contains({cat}, 'shopee') THEN 'shopee / marketplace'
         WHEN contains({cat}, 'amazon') AND contains({cat}, 'review') THEN 'amazon product reviews'
         WHEN contains({cat}, 'product') AND contains({cat}, 'review') THEN 'product reviews'
         WHEN contains({cat}, 'sentiment') THEN 'sentiment analysis'
         WHEN contains({cat}, 'ecommerce') OR contains({cat}, 'e-commerce') OR contains({cat}, 'retail')
           THEN 'e-commerce / retail'
         WHEN contains({cat}, 'customer') THEN 'customer behaviour / support'
         WHEN contains({cat}, 'image') THEN 'image / visual search'
         ELSE 'general / needs review' END AS category,
    ((CASE WHEN description <> '' THEN 20 ELSE 0 END) + (CASE WHEN licence <> '' THEN 20 ELSE 0 END)
     + (CASE WHEN language <> '' THEN 10 ELSE 0 END) + (CASE WHEN task_categories <> '' THEN 15 ELSE 0 END)
     + (CASE WHEN tags <> '' THEN 10 ELSE 0 END))::INTEGER AS metadata_quality_score
  FROM {source}
),
rel_scored AS (
  SELECT *, round(keyword_score + log10(downloads + 1) * 20.0 + log10(likes + 1) * 15.0, 2)::DOUBLE
            AS relevance_score
  FROM kw_scored
),
all_scored AS (
  SELECT *, round(relevance_score + metadata_quality_score * 0.3::DOUBLE, 2)::DOUBLE AS overall_score
  FROM rel_scored
),
decided AS (
  SELECT *,
    CASE category
      WHEN 'amazon product reviews' THEN 'review analysis, sentiment, ratings, product categories'
      WHEN 'shopee / marketplace' THEN 'marketplace research, product categories, regional e-commerce'
      WHEN 'product reviews' THEN 'sentiment analysis, complaint mining, consumer preferences'
      WHEN 'e-commerce / retail' THEN 'online retail analysis, catalogue or behaviour research'
      WHEN 'customer behaviour / support' THEN 'customer-service pattern analysis'
      WHEN 'image / visual search' THEN 'visual product search; not priority for text review analysis'
      ELSE 'manual review needed' END AS use_case,
    CASE WHEN access = 'gated' THEN 'check access'
         WHEN licence = '' THEN 'check licence'
         WHEN overall_score >= 175 AND downloads >= 100 THEN 'strong candidate'
         WHEN contains(category, 'product reviews') OR contains(category, 'amazon')
              OR contains(category, 'shopee') THEN 'review manually'
         WHEN contains(category, 'image') OR contains(category, 'support') THEN 'secondary'
         ELSE 'low priority' END AS decision,
    coalesce(nullif(concat_ws('; ',
      CASE WHEN access = 'gated' THEN 'access may be restricted' END,
      CASE WHEN licence = '' THEN 'licence missing' END,
      CASE WHEN contains(category, 'product reviews') OR contains(category, 'amazon')
                OR contains(category, 'shopee') THEN 'matches product/e-commerce review focus' END,
      CASE WHEN downloads >= 100 THEN 'has meaningful download activity' END,
      CASE WHEN overall_score >= 175 THEN 'high overall score' END), ''),
      'weak relevance or limited metadata') AS reason
  FROM all_scored
),
triaged AS (
  SELECT *, (CASE decision WHEN 'strong candidate' THEN 1 WHEN 'review manually' THEN 2
             WHEN 'secondary' THEN 3 WHEN 'check licence' THEN 4 WHEN 'check access' THEN 5
             WHEN 'low priority' THEN 6 ELSE 99 END)::INTEGER AS decision_rank
  FROM decided
)"""


def hits_cte(source: str = "hub_datasets", order: str = "catalog_pos, dataset_id") -> str:
    return rf"""
terms AS (
  SELECT term_ord, term, hit_limit,
         list_filter(regexp_split_to_array(lower(term), '{_WS}+'), lambda w: w <> '') AS words
  FROM search_terms
),
matches AS (
  SELECT t.term_ord, t.term, t.hit_limit, c.catalog_pos, c.id AS dataset_id
  FROM {source} c JOIN terms t
    ON len(t.words) > 0 AND list_bool_and(list_transform(t.words, lambda w: contains(lower(c.id), w)))
),
hits AS (
  SELECT term_ord, term, catalog_pos, dataset_id,
         row_number() OVER (PARTITION BY term_ord ORDER BY {order})::INTEGER AS hit_rank,
         hit_limit
  FROM matches
  QUALIFY hit_rank <= hit_limit
)"""


HITS_CTE = hits_cte()

SEARCH_HITS_SQL = f"""WITH {HITS_CTE}
SELECT term_ord, term, hit_rank, catalog_pos, dataset_id FROM hits"""

SHORTLIST_DEDUP_FIRST_SQL = f"""WITH {HITS_CTE}
SELECT dataset_id, term_ord, term, hit_rank, catalog_pos FROM hits
QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY term_ord, hit_rank) = 1"""

def hit_rows_cte(source: str = "hub_datasets", order: str = "catalog_pos, dataset_id",
                 key: str = "catalog_pos") -> str:
    return f"""{hits_cte(source, order)}, {normalized_cte(source)},
hit_rows AS (
  SELECT h.term_ord, h.hit_rank, h.term, n.*
  FROM hits h JOIN normalized n ON n.{key} = h.{key}
)"""


_HIT_ROWS_CTE = hit_rows_cte()

_SHORTLIST_SELECT = """'hugging face' AS source, term AS search_term, dataset_id, category, use_case,
  downloads, likes, relevance_score, metadata_quality_score, overall_score, decision_rank, decision,
  reason, access, licence, language, task_categories, tags, description, url"""

SEARCH_HITS_SCORED_SQL = f"""WITH {_HIT_ROWS_CTE}, {_scored_cte('hit_rows', 'term')}
SELECT term_ord, hit_rank, term AS search_term, dataset_id, category, use_case, downloads, likes,
  relevance_score, metadata_quality_score, overall_score, decision_rank, decision, reason, access,
  licence, language, task_categories, tags, description
FROM triaged"""

def shortlist_cte(source: str = "hub_datasets", order: str = "catalog_pos, dataset_id",
                  key: str = "catalog_pos") -> str:
    return f"""{hit_rows_cte(source, order, key)},
first_hits AS (
  SELECT * FROM hit_rows
  QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY term_ord, hit_rank) = 1
), {_scored_cte('first_hits', 'term')}"""


_SHORTLIST_CTE = shortlist_cte()

DATASET_SHORTLIST_SQL = f"""WITH {_SHORTLIST_CTE}
SELECT {_SHORTLIST_SELECT} FROM triaged"""

SHORTLIST_RANKING_SQL = f"""WITH {_SHORTLIST_CTE}
SELECT row_number() OVER (ORDER BY decision_rank, overall_score DESC, relevance_score DESC,
                          downloads DESC, term_ord, hit_rank)::INTEGER AS position,
       dataset_id, decision_rank, overall_score
FROM triaged"""

_CATALOG_SCORED = f"""WITH {NORMALIZED_CTE}, {_scored_cte('normalized', "''")}"""

CATALOG_NORMALIZED_SQL = f"""WITH {NORMALIZED_CTE}
SELECT catalog_pos, dataset_id, downloads, likes, access, description, tags, licence, language,
       task_categories, url
FROM normalized"""

CATALOG_KEYWORD_SCORE_SQL = f"""{_CATALOG_SCORED}
SELECT catalog_pos, dataset_id, keyword_score FROM triaged"""

CATALOG_RELEVANCE_SQL = f"""{_CATALOG_SCORED}
SELECT catalog_pos, dataset_id, relevance_score FROM triaged"""

CATALOG_METADATA_QUALITY_SQL = f"""{_CATALOG_SCORED}
SELECT catalog_pos, dataset_id, metadata_quality_score FROM triaged"""

CATALOG_CATEGORY_SQL = f"""{_CATALOG_SCORED}
SELECT catalog_pos, dataset_id, category, use_case FROM triaged"""

CATALOG_DECISION_SQL = f"""{_CATALOG_SCORED}
SELECT catalog_pos, dataset_id, overall_score, decision, decision_rank, reason FROM triaged"""

# The whole catalog scored with an empty term, one row per id (first listing).
FULL_TRIAGE_CTE = f"""{NORMALIZED_CTE},
first_listed AS (
  SELECT * FROM normalized
  QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY catalog_pos) = 1
), {_scored_cte('first_listed', "''")}"""

FULL_CATALOG_TRIAGE_SQL = f"""WITH {FULL_TRIAGE_CTE}
SELECT dataset_id, catalog_pos, category, use_case, downloads, likes, relevance_score,
  metadata_quality_score, overall_score, decision_rank, decision, reason, access, licence,
  language, task_categories, tags, description
FROM triaged"""
