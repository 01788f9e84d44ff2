"""Similar datasets: hand-made profiles, and how the pairs are summed up."""

from __future__ import annotations

import math

from shelfscope.plans.alternatives import similar_datasets


def test_pairs_are_summed_up_where_the_words_of_a_dataset_are(spark):
    profiles = spark.createDataFrame(
        [("a", ["red", "shoes"]), ("b", ["red", "hats"]), ("c", ["blue", "shoes", "red"]), ("d", ["cars"]), ("e", [])],
        "id string, words array<string>")
    asked = spark.createDataFrame([("a",), ("d",)], "dataset_id string")
    offered = spark.createDataFrame([("b", 2), ("c", 3), ("e", 5)], "alternative_id string, catalog_pos long")
    found = similar_datasets(profiles, asked, offered)
    red, two, one = (math.log(5 / n) ** 2 for n in (3, 2, 1))
    near_c = (red + two) / math.sqrt((red + two) * (red + two + one))
    near_b = red / math.sqrt((red + two) * (red + one))
    assert [tuple(r) for r in found.select("dataset_id", "rank", "alternative_id", "similarity").orderBy("rank").collect()] == [
        ("a", 1, "c", round(near_c, 6)), ("a", 2, "b", round(near_b, 6))]
    # A shuffle by both ids would carry a row for every shared word of every pair.
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("dataset_id" in line and "alternative_id" in line for line in shuffles)
