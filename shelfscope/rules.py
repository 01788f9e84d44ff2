"""Default rules of the triage and review jobs.

These values decide results, so they are kept together here as plain data.
Every job takes them as parameters; the defaults below reproduce the
standard triage and review reports.
"""

from __future__ import annotations

# Search terms used when no terms table is given, in search order.
SEARCH_TERMS = (
    "ecommerce",
    "shopping",
    "product reviews",
    "consumer behaviour",
    "market research",
    "amazon reviews",
    "online retail",
    "customer reviews",
    "product sentiment",
    "marketplace",
    "shopee product reviews",
)
DEFAULT_HIT_LIMIT = 20

# Keyword weights of the relevance score: each keyword found as a substring
# of the match text adds its weight once (positive keywords, then negative).
POSITIVE_KEYWORDS = (
    ("amazon", 35),
    ("review", 35),
    ("reviews", 35),
    ("product", 30),
    ("products", 30),
    ("ecommerce", 30),
    ("e-commerce", 30),
    ("shopping", 25),
    ("retail", 25),
    ("customer", 20),
    ("sentiment", 20),
    ("marketplace", 20),
    ("rating", 15),
    ("ratings", 15),
    ("consumer", 15),
    ("shopee", 30),
)
NEGATIVE_KEYWORDS = (
    ("audio", -40),
    ("image", -25),
    ("video", -25),
    ("chatbot", -20),
    ("faq", -15),
    ("games", -15),
    ("multilingual", -10),
)
KEYWORD_WEIGHTS = POSITIVE_KEYWORDS + NEGATIVE_KEYWORDS

# Popularity weights: weight * log10(count + 1).
DOWNLOAD_WEIGHT = 20.0
LIKE_WEIGHT = 15.0
# overall_score = relevance_score + QUALITY_FACTOR * metadata_quality_score
QUALITY_FACTOR = 0.3

# Category rules, tested in order; the first that holds wins. Each rule is a
# list of alternatives that must all hold, and an alternative holds when the
# text contains any of its substrings.
CATEGORY_RULES = (
    ("shopee / marketplace", (("shopee",),)),
    ("amazon product reviews", (("amazon",), ("review",))),
    ("product reviews", (("product",), ("review",))),
    ("sentiment analysis", (("sentiment",),)),
    ("e-commerce / retail", (("ecommerce", "e-commerce", "retail"),)),
    ("customer behaviour / support", (("customer",),)),
    ("image / visual search", (("image",),)),
)
FALLBACK_CATEGORY = "general / needs review"

# Suggested use case per category; any other category gets the fallback.
USE_CASES = (
    ("amazon product reviews", "review analysis, sentiment, ratings, product categories"),
    ("shopee / marketplace", "marketplace research, product categories, regional e-commerce"),
    ("product reviews", "sentiment analysis, complaint mining, consumer preferences"),
    ("e-commerce / retail", "online retail analysis, catalogue or behaviour research"),
    ("customer behaviour / support", "customer-service pattern analysis"),
    ("image / visual search", "visual product search; not priority for text review analysis"),
)
FALLBACK_USE_CASE = "manual review needed"

# Sort rank of each decision; an unknown decision ranks 99.
DECISION_RANKS = (
    ("strong candidate", 1),
    ("review manually", 2),
    ("secondary", 3),
    ("check licence", 4),
    ("check access", 5),
    ("low priority", 6),
)
UNKNOWN_DECISION_RANK = 99

# Thresholds and category markers of the decision and reason rules.
STRONG_SCORE = 175
MEANINGFUL_DOWNLOADS = 100
FOCUS_MARKERS = ("product reviews", "amazon", "shopee")
SECONDARY_MARKERS = ("image", "support")

# Reason texts, in the order they are joined with "; ".
REASON_GATED = "access may be restricted"
REASON_NO_LICENCE = "licence missing"
REASON_FOCUS = "matches product/e-commerce review focus"
REASON_DOWNLOADS = "has meaningful download activity"
REASON_HIGH_SCORE = "high overall score"
REASON_FALLBACK = "weak relevance or limited metadata"
REASON_SEPARATOR = "; "

# Metadata completeness points per non-empty field.
QUALITY_POINTS = (
    ("description", 20),
    ("licence", 20),
    ("language", 10),
    ("task_categories", 15),
    ("tags", 10),
)

# Card metadata keys the triage reads (case-sensitive).
CARD_KEYS = ("license", "language", "task_categories")

# Normalization limits and shortlist literals.
DESCRIPTION_MAX_CHARS = 220
LIST_MAX_ITEMS = 8
SOURCE_LABEL = "hugging face"
URL_PREFIX = "https://huggingface.co/datasets/"

# Column roles of a review table, by name in priority order.
TEXT_COLUMN_CANDIDATES = ("text", "review", "review_body", "content", "sentence", "comment")
LABEL_COLUMN_CANDIDATES = ("label", "rating", "stars", "overall", "score", "sentiment")
NULL_TEXT_WIDTH = 4  # a missing value prints as "None"

# Sentiment rules: numeric labels split at two quantiles; text labels match
# unanchored patterns on the lowercased label, positive tested first.
LOWER_QUANTILE = 0.35
UPPER_QUANTILE = 0.65
POSITIVE_LABEL_PATTERN = "positive|good|great|4|5"
NEGATIVE_LABEL_PATTERN = "negative|bad|poor|1|2"
SENTIMENT_GROUPS = ("negative", "neutral", "positive", "unknown")

# Words: runs of three or more ASCII letters of the lowercased text.
WORD_PATTERN = "[a-z]{3,}"

# Stopwords removed from the word lists (52 words).
STOPWORDS = frozenset((
    "the", "and", "for", "this", "that", "with", "you", "was", "but", "are",
    "not", "have", "they", "from", "his", "her", "she", "him", "our", "your",
    "its", "very", "one", "all", "can", "had", "has", "were", "out", "get",
    "would", "there", "their", "what", "when", "which", "about", "also",
    "just", "too", "use", "used", "using", "buy", "bought", "like", "really",
    "product", "item", "amazon", "ordered", "received",
))

# Review job defaults.
DEFAULT_REVIEW_DATASET = "harbor-analytics/storefront-reviews-en"
DEFAULT_SPLIT = "train"
SAMPLE_SEED = 42
SAMPLE_SIZE = 5000
PREVIEW_ROWS = 100
TOP_N = 30

# Report charts: name, title, source table.
CHARTS = (
    ("sentiment_distribution", "review sentiment distribution", "sentiment_counts"),
    ("negative_phrases", "top negative review phrases", "negative_phrases"),
    ("positive_phrases", "top positive review phrases", "positive_phrases"),
)

# Column display widths are capped at this many characters.
MAX_COLUMN_WIDTH = 45
