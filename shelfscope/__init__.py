"""shelfscope: dataset triage and product-review analysis on Spark.

Two families of jobs share this package:

* catalog triage - search a dataset-catalog snapshot with a list of terms,
  score, classify and decide every hit, keep one row per dataset and rank
  the result into a shortlist;
* review analysis - label product reviews as positive, negative, neutral or
  unknown from their label column, profile the table and rank the words and
  phrases that dominate each sentiment group.

Everything is expressed with DataFrame operations and built-in column
functions, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
