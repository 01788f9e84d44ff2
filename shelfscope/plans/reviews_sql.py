"""Reference SQL (DuckDB dialect) for the review queries.

Each constant states what one review query returns over the raw tables
registered as views under their own names; the tests compare the Spark
results with them.
"""

from __future__ import annotations

_WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_STOPWORDS = ("the and for this that with you was but are not have they from his her she him "
              "our your its very one all can had has were out get would there their what when "
              "which about also just too use used using buy bought like really product item "
              "amazon ordered received").split()
_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in _STOPWORDS) + "]"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATASET = "harbor-analytics/storefront-reviews-en"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^{_WS}+|{_WS}+\z', '', 'g')"


def _words(x: str) -> str:
    # Dotted capital I lowercases to two code points in Python and the JVM.
    lowered = f"lower(replace({x}, chr(304), 'i' || chr(775)))"
    return (f"coalesce(list_filter(regexp_extract_all({lowered}, '[a-z]{{3,}}'), "
            f"lambda w: NOT list_contains({_STOP_LIST}, w)), []::VARCHAR[])")


def _grams(w: str, n: int) -> str:
    if n == 1:
        return w
    parts = " || ' ' || ".join(f"{w}[i + {k}]" for k in range(n))
    return f"list_transform(range(1, len({w}) - {n - 2}), lambda i: {parts})"


def _num(x: str) -> str:
    s = _strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def _grouped(source: str, name: str = "grp", keys: str = "dataset_id") -> str:
    """CTEs adding sentiment_group to ``source`` with cut points per ``keys``."""
    using = f"USING ({keys})" if keys else "ON TRUE"
    key_sel = f"{keys}, " if keys else ""
    group_by = f"GROUP BY {keys}" if keys else ""
    return f"""
{name}_num AS (SELECT *, {_num('label')} AS _x FROM {source}),
{name}_cuts AS (SELECT {key_sel}count(_x) AS _n, quantile_cont(_x, 0.35) AS _lo,
                       quantile_cont(_x, 0.65) AS _hi FROM {name}_num {group_by}),
{name} AS (
  SELECT {name}_num.* EXCLUDE (_x),
    CASE WHEN coalesce(_n, 0) > 0 THEN
           CASE WHEN _x >= _hi THEN 'positive' WHEN _x <= _lo THEN 'negative' ELSE 'neutral' END
         ELSE CASE WHEN regexp_matches(lower(label), 'positive|good|great|4|5') THEN 'positive'
                   WHEN regexp_matches(lower(label), 'negative|bad|poor|1|2') THEN 'negative'
                   ELSE 'neutral' END END AS sentiment_group
  FROM {name}_num LEFT JOIN {name}_cuts {using}
)"""


# ----------------------------------------------------------- one split

_SCAN_CTE = f"""scan AS (
  SELECT * EXCLUDE (dataset_id, split) FROM product_reviews
  WHERE dataset_id = '{DATASET}' AND split = 'train'
),
sample AS (
  SELECT review_id, md5('42:' || review_id::VARCHAR) AS sample_key, * EXCLUDE (review_id)
  FROM scan ORDER BY sample_key, ingested_at LIMIT 5000
), {_grouped('sample', 'labelled', '')}"""

DATASET_SPLIT_SCAN_SQL = f"""SELECT * EXCLUDE (dataset_id, split) FROM product_reviews
WHERE dataset_id = '{DATASET}' AND split = 'train'"""

REVIEW_SAMPLE_SQL = f"""WITH {_SCAN_CTE} SELECT * FROM sample"""

REVIEW_SENTIMENT_GROUPS_SQL = f"""WITH {_SCAN_CTE}
SELECT review_id, label, sentiment_group FROM labelled"""

REVIEW_OVERVIEW_SQL = f"""WITH {_SCAN_CTE}
SELECT '{DATASET}' AS dataset_id, count(*)::BIGINT AS rows_loaded, 13::INTEGER AS columns_loaded,
       'text' AS text_column, 'label' AS label_column
FROM labelled"""

_SAMPLE_COLUMNS = (("review_id", "bigint"), ("product_id", "string"), ("reviewer_id", "string"),
                   ("product_category", "string"), ("review_title", "string"), ("text", "string"),
                   ("label", "string"), ("label_text", "string"), ("stars", "int"),
                   ("lang", "string"), ("created_at", "timestamp"), ("ingested_at", "timestamp"),
                   ("sentiment_group", "string"))


def _column_summary(source: str, columns) -> str:
    parts = []
    for name, dtype in columns:
        parts.append(
            f"SELECT '{name}' AS \"column\", '{dtype}' AS dtype, count({name})::BIGINT AS non_null, "
            f"(count(*) - count({name}))::BIGINT AS missing, "
            f"CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even((count(*) - count({name}))::DOUBLE "
            f"/ count(*) * 100.0 * 100.0, 0) / 100.0 END AS missing_pct, "
            f"count(DISTINCT {name})::BIGINT AS unique_values FROM {source}")
    return "\nUNION ALL ".join(parts)


REVIEW_COLUMN_SUMMARY_SQL = f"""WITH {_SCAN_CTE}
{_column_summary('labelled', _SAMPLE_COLUMNS)}"""

REVIEW_SENTIMENT_COUNTS_SQL = f"""WITH {_SCAN_CTE}
SELECT sentiment_group, count(*)::BIGINT AS count FROM labelled GROUP BY sentiment_group"""


def _sample_terms(sizes) -> str:
    unions = " UNION ALL ".join(
        f"SELECT sentiment_group, {n} AS ngram_size, unnest({_grams('w', n)}) AS term FROM tok"
        for n in sizes)
    return f"""WITH {_SCAN_CTE},
tok AS (SELECT sentiment_group, {_words('text')} AS w FROM labelled
        WHERE sentiment_group IN ('negative', 'positive')),
occ AS ({unions}),
counted AS (SELECT sentiment_group, ngram_size, term, count(*)::BIGINT AS count FROM occ
            GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sentiment_group, ngram_size
                                        ORDER BY count DESC, term)::INTEGER AS rank FROM counted
           QUALIFY rank <= 30)"""


REVIEW_TOP_WORDS_SQL = f"""{_sample_terms((1,))}
SELECT sentiment_group, rank, term, count FROM ranked"""

REVIEW_TOP_PHRASES_SQL = f"""{_sample_terms((2,))}
SELECT sentiment_group, rank, term, count FROM ranked"""

REVIEW_TOP_TRIGRAMS_SQL = f"""{_sample_terms((3,))}
SELECT sentiment_group, rank, term, count FROM ranked"""

REVIEW_TOP_TERMS_BY_SENTIMENT_SQL = f"""{_sample_terms((1, 2))}
SELECT sentiment_group, ngram_size::INTEGER AS ngram_size, rank, term, count FROM ranked"""

REVIEW_PREVIEW_SQL = f"""WITH {_SCAN_CTE}
SELECT * EXCLUDE (sample_key) FROM labelled ORDER BY sample_key, ingested_at LIMIT 100"""

REVIEW_CHART_SERIES_SQL = f"""{_sample_terms((2,))},
series AS (
  SELECT 'sentiment_distribution' AS chart, 'review sentiment distribution' AS title,
         sentiment_group AS label, count(*)::BIGINT AS value FROM labelled GROUP BY sentiment_group
  UNION ALL
  SELECT sentiment_group || '_phrases', 'top ' || sentiment_group || ' review phrases', term, count
  FROM ranked
)
SELECT chart, title, row_number() OVER (PARTITION BY chart ORDER BY value, label)::INTEGER AS position,
       label, value FROM series"""

REVIEW_ANALYSIS_SQL = f"""{_sample_terms((1, 2))}
SELECT 'sentiment_counts' AS sheet,
       row_number() OVER (ORDER BY count(*) DESC, sentiment_group)::INTEGER AS position,
       sentiment_group AS term, count(*)::BIGINT AS count
FROM labelled GROUP BY sentiment_group
UNION ALL
SELECT sentiment_group || CASE WHEN ngram_size = 1 THEN '_words' ELSE '_phrases' END, rank, term, count
FROM ranked"""


# -------------------------------------------------------- all datasets

_ALL_GROUPED = f"""{_grouped('product_reviews', 'grp')}"""
_TRAIN_GROUPED = f"""train AS (SELECT * FROM product_reviews WHERE split = 'train'),
{_grouped('train', 'grp')}"""

REVIEW_ANALYSIS_BY_DATASET_SQL = f"""WITH {_TRAIN_GROUPED},
tok AS (SELECT dataset_id, sentiment_group, {_words('text')} AS w FROM grp
        WHERE sentiment_group IN ('negative', 'positive')),
occ AS (SELECT dataset_id, sentiment_group, 1 AS ngram_size, unnest(w) AS term FROM tok
        UNION ALL
        SELECT dataset_id, sentiment_group, 2, unnest({_grams('w', 2)}) FROM tok),
counted AS (SELECT dataset_id, sentiment_group, ngram_size, term, count(*)::BIGINT AS count
            FROM occ GROUP BY ALL)
SELECT dataset_id, sentiment_group, ngram_size::INTEGER AS ngram_size,
       row_number() OVER (PARTITION BY dataset_id, sentiment_group, ngram_size
                          ORDER BY count DESC, term)::INTEGER AS rank, term, count
FROM counted QUALIFY rank <= 30"""

DATASET_SENTIMENT_COUNTS_SQL = f"""WITH {_TRAIN_GROUPED}
SELECT dataset_id, sentiment_group, count(*)::BIGINT AS count FROM grp GROUP BY ALL"""

REVIEW_TERM_COUNTS_SQL = f"""WITH {_ALL_GROUPED},
tok AS (SELECT dataset_id, sentiment_group, {_words('text')} AS w FROM grp),
occ AS (SELECT dataset_id, sentiment_group, 1 AS ngram_size, unnest(w) AS term FROM tok
        UNION ALL
        SELECT dataset_id, sentiment_group, 2, unnest({_grams('w', 2)}) FROM tok)
SELECT dataset_id, sentiment_group, ngram_size::INTEGER AS ngram_size, term, count(*)::BIGINT AS count
FROM occ GROUP BY ALL"""

REVIEW_TOKENS_SQL = f"""WITH tok AS (SELECT review_id, ingested_at, {_words('text')} AS w FROM product_reviews)
SELECT review_id, ingested_at, w AS words, {_grams('w', 2)} AS bigrams FROM tok"""

REVIEW_LABEL_DISTRIBUTION_SQL = f"""WITH {_ALL_GROUPED}
SELECT dataset_id, label, {_num('label')} AS numeric_value, sentiment_group, count(*)::BIGINT AS rows
FROM grp GROUP BY dataset_id, label, sentiment_group"""

REVIEW_LABEL_CUTS_SQL = f"""WITH n AS (SELECT dataset_id, {_num('label')} AS x FROM product_reviews)
SELECT dataset_id, count(x)::BIGINT AS numeric_labels, quantile_cont(x, 0.35) AS lo,
       quantile_cont(x, 0.65) AS hi, CASE WHEN count(x) > 0 THEN 'numeric' ELSE 'text' END AS mode
FROM n GROUP BY dataset_id"""

REVIEW_LABEL_COERCION_SQL = f"""WITH n AS (SELECT dataset_id, label, {_num('label')} AS x FROM product_reviews)
SELECT dataset_id, count(x)::BIGINT AS numeric, (count(label) - count(x))::BIGINT AS unparseable,
       (count(*) - count(label))::BIGINT AS missing, count(DISTINCT label)::BIGINT AS distinct_labels
FROM n GROUP BY dataset_id"""

REVIEW_LANGUAGE_MIX_SQL = f"""WITH r AS (
  SELECT dataset_id, lang, CASE WHEN len({_words('text')}) > 0 THEN 1 ELSE 0 END AS worded
  FROM product_reviews),
per AS (SELECT dataset_id, lang, count(*) AS rows, sum(worded) AS worded FROM r GROUP BY ALL)
SELECT dataset_id, lang, rows::BIGINT AS rows,
       rows::DOUBLE / sum(rows) OVER (PARTITION BY dataset_id) AS share,
       sum(worded) OVER (PARTITION BY dataset_id)::DOUBLE / sum(rows) OVER (PARTITION BY dataset_id)
         AS english_words_share
FROM per"""

REVIEW_WORDS_BY_CATEGORY_SQL = f"""WITH {_ALL_GROUPED},
tok AS (SELECT lower({_strip('product_category')}) AS category, sentiment_group,
               {_words('text')} AS w FROM grp
        WHERE sentiment_group IN ('negative', 'positive') AND product_category IS NOT NULL),
counted AS (SELECT category, sentiment_group, unnest(w) AS term FROM tok),
agg AS (SELECT category, sentiment_group, term, count(*)::BIGINT AS count FROM counted GROUP BY ALL)
SELECT category, sentiment_group,
       row_number() OVER (PARTITION BY category, sentiment_group ORDER BY count DESC, term)::INTEGER
         AS rank, term, count
FROM agg QUALIFY rank <= 20"""

REVIEW_SENTIMENT_BY_MONTH_SQL = f"""WITH {_ALL_GROUPED},
m AS (SELECT dataset_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month,
             sentiment_group, count(*) AS reviews
      FROM grp WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT dataset_id, month, sentiment_group, reviews::BIGINT AS reviews,
       reviews::DOUBLE / sum(reviews) OVER (PARTITION BY dataset_id, month) AS share
FROM m"""

REVIEW_DUPLICATES_SQL = """WITH g AS (
  SELECT review_id, count(*) AS copies,
         count(DISTINCT (dataset_id, split, product_id, reviewer_id, product_category, review_title,
                         text, label, label_text, stars, lang, created_at)) AS distinct_versions,
         min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
         count(DISTINCT (dataset_id, split, product_id, reviewer_id, product_category, review_title,
                         text, label, label_text, stars, lang, created_at, ingested_at)) AS whole
  FROM product_reviews GROUP BY review_id HAVING count(*) > 1)
SELECT review_id, copies::BIGINT AS copies, distinct_versions::BIGINT AS distinct_versions,
       first_ingested, last_ingested, (copies - whole)::BIGINT AS exact_copies
FROM g"""

REVIEW_LENGTH_BY_GROUP_SQL = f"""WITH {_ALL_GROUPED},
b AS (SELECT *, (text IS NULL OR {_strip('text')} = '') AS blank FROM grp)
SELECT dataset_id, sentiment_group, count(*)::BIGINT AS reviews,
       sum(CASE WHEN blank THEN 1 ELSE 0 END)::BIGINT AS empty_texts,
       avg(CASE WHEN NOT blank THEN length(text) END) AS avg_chars,
       max(CASE WHEN NOT blank THEN length(text) END)::BIGINT AS max_chars,
       avg(CASE WHEN NOT blank THEN len({_words('text')}) END) AS avg_words
FROM b GROUP BY ALL"""

REVIEW_LATE_ROWS_SQL = """WITH d AS (
  SELECT dataset_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month,
         epoch_us(ingested_at) - epoch_us(created_at) AS delay
  FROM product_reviews WHERE created_at IS NOT NULL)
SELECT dataset_id, month, sum(CASE WHEN delay > 7 * 86400000000 THEN 1 ELSE 0 END)::BIGINT AS late_rows,
       count(*)::BIGINT AS total_rows, max(delay) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY ALL HAVING late_rows > 0"""

REVIEW_LABEL_STAR_AGREEMENT_SQL = f"""WITH {_ALL_GROUPED}
SELECT dataset_id, sentiment_group,
       CASE WHEN stars IN (4, 5) THEN 'positive' WHEN stars IN (1, 2) THEN 'negative'
            WHEN stars = 3 THEN 'neutral' END AS star_group, count(*)::BIGINT AS rows
FROM grp WHERE stars IS NOT NULL GROUP BY ALL"""

REVIEW_LOAD_CTE = f"""latest AS (
  SELECT * FROM product_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC,
      dataset_id DESC NULLS LAST, split DESC NULLS LAST, product_id DESC NULLS LAST,
      reviewer_id DESC NULLS LAST, product_category DESC NULLS LAST, review_title DESC NULLS LAST,
      text DESC NULLS LAST, label DESC NULLS LAST, label_text DESC NULLS LAST,
      stars DESC NULLS LAST, lang DESC NULLS LAST, created_at DESC NULLS LAST) = 1
),
checked AS (
  SELECT l.*, CASE WHEN l.text IS NULL OR {_strip('l.text')} = '' THEN 'empty text'
                   WHEN l.dataset_id NOT IN (SELECT id FROM hub_datasets) OR l.dataset_id IS NULL
                     THEN 'unknown dataset'
                   WHEN l.stars IS NOT NULL AND (l.stars < 1 OR l.stars > 5) THEN 'bad stars' END AS reason
  FROM latest l
),
clean AS (
  SELECT review_id, dataset_id, lower({_strip('split')}) AS split, product_id, reviewer_id,
         product_category, review_title, text, label, label_text, stars, lang, created_at, ingested_at
  FROM checked WHERE reason IS NULL
)"""

REVIEW_LOAD_SQL = f"""WITH {REVIEW_LOAD_CTE} SELECT * FROM clean"""

PRODUCT_REVIEW_SUMMARY_SQL = f"""WITH {REVIEW_LOAD_CTE}, {_grouped('clean', 'grp')},
neg AS (SELECT product_id, unnest({_words('text')}) AS term FROM grp WHERE sentiment_group = 'negative'),
top AS (SELECT product_id, term FROM (SELECT product_id, term, count(*) AS c FROM neg GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY c DESC, term) = 1)
SELECT g.product_id, count(*)::BIGINT AS reviews, avg(stars) AS avg_stars,
       avg(CASE WHEN sentiment_group = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_share,
       avg(CASE WHEN sentiment_group = 'negative' THEN 1.0 ELSE 0.0 END) AS negative_share,
       any_value(top.term) AS top_negative_word
FROM grp g LEFT JOIN top USING (product_id) GROUP BY g.product_id"""

REVIEWER_ACTIVITY_SQL = f"""WITH {REVIEW_LOAD_CTE}
SELECT reviewer_id, count(*)::BIGINT AS reviews, count(DISTINCT dataset_id)::BIGINT AS datasets,
       count(DISTINCT product_id)::BIGINT AS products, avg(stars) AS avg_stars,
       min(created_at) AS first_review, max(created_at) AS last_review
FROM clean WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
ORDER BY reviews DESC, reviewer_id LIMIT 1000"""

_DATASET_STATS_CTE = f"""{_ALL_GROUPED},
stats AS (
  SELECT dataset_id, count(*)::BIGINT AS reviews, count(DISTINCT review_id)::BIGINT AS distinct_reviews,
         CASE WHEN max(coalesce(_n, 0)) > 0 THEN 'numeric' ELSE 'text' END AS mode,
         avg(CASE WHEN sentiment_group = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_share,
         avg(CASE WHEN sentiment_group = 'negative' THEN 1.0 ELSE 0.0 END) AS negative_share,
         avg(CASE WHEN sentiment_group = 'neutral' THEN 1.0 ELSE 0.0 END) AS neutral_share
  FROM grp LEFT JOIN grp_cuts USING (dataset_id) GROUP BY dataset_id
)"""

SPLIT_INVENTORY_CHECK_SQL = f"""WITH d AS (
  SELECT dataset_id, lower({_strip('split')}) AS split, sum(num_rows)::BIGINT AS declared_rows
  FROM dataset_splits GROUP BY ALL),
a AS (SELECT dataset_id, lower({_strip('split')}) AS split, count(*)::BIGINT AS actual_rows
      FROM product_reviews WHERE split IS NOT NULL GROUP BY ALL)
SELECT coalesce(d.dataset_id, a.dataset_id) AS dataset_id, coalesce(d.split, a.split) AS split,
       d.declared_rows, coalesce(a.actual_rows, 0)::BIGINT AS actual_rows,
       CASE WHEN coalesce(a.actual_rows, 0) = 0 AND d.declared_rows IS NOT NULL THEN 'missing'
            WHEN d.dataset_id IS NULL THEN 'undeclared'
            WHEN d.declared_rows IS NULL THEN 'unknown'
            WHEN d.declared_rows = coalesce(a.actual_rows, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM d FULL JOIN a ON d.dataset_id = a.dataset_id AND d.split = a.split"""

DATASET_SPLIT_SUMMARY_SQL = f"""SELECT dataset_id,
  list_sort(list_distinct(list(lower({_strip('split')})))) AS splits,
  (count(DISTINCT config_name) + max(CASE WHEN config_name IS NULL THEN 1 ELSE 0 END))::BIGINT AS configs,
  sum(num_rows)::BIGINT AS declared_rows, sum(num_bytes)::BIGINT AS declared_bytes,
  coalesce(list_sort(list_distinct(list(file_format) FILTER (WHERE file_format IS NOT NULL))), [])
    AS formats,
  max(updated_at) AS last_update
FROM dataset_splits GROUP BY dataset_id"""


def _with_triage():
    from shelfscope.plans import triage_sql
    return triage_sql


DATASET_REVIEW_STATS_SQL = f"""WITH {_with_triage().FULL_TRIAGE_CTE}, {_DATASET_STATS_CTE}
SELECT s.dataset_id, reviews, distinct_reviews, mode, positive_share, negative_share, neutral_share,
       t.decision, t.overall_score
FROM stats s LEFT JOIN triaged t USING (dataset_id)"""

SHORTLIST_WITH_REVIEWS_SQL = f"""WITH {_with_triage()._SHORTLIST_CTE}, {_DATASET_STATS_CTE}
SELECT t.dataset_id, t.decision_rank, t.decision, t.overall_score,
       coalesce(s.reviews, 0)::BIGINT AS reviews, s.positive_share, s.negative_share
FROM triaged t LEFT JOIN stats s USING (dataset_id)"""

CATALOG_SNAPSHOT_LOAD_SQL = f"""SELECT * FROM hub_datasets
WHERE coalesce(regexp_full_match(id, '[^/]+/[^/]+'), false)
  AND NOT coalesce(downloads < 0 OR likes < 0, false)
  AND NOT (card_data IS NOT NULL AND {_strip('card_data')} <> ''
           AND NOT CASE WHEN json_valid(card_data) THEN json_type(card_data::JSON) = 'OBJECT'
                        ELSE false END)"""
