"""Prepares a training corpus: five stages from raw documents to a weighted mix.

Each stage takes the documents that the one before kept and returns those it
keeps itself; the last one adds how often each document is to be used. ``run``
stores every stage's result in the shared checkpoint folder, so a lost executor
never sets the work back by more than one stage.

    spark-submit corpus_pipeline.py <folder of tables> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm import decontaminate, language, mixing, secrets, simhash
from shelfscope.llm.common import documents, stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly written in one known language."""
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.keep_one_of_each(docs, words=4, max_bits=4)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, decontaminate.benchmark_items(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with their secrets masked."""
    return secrets.redact_secrets(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight the documents so that their domains have the wanted shares."""
    return mixing.mix_documents(docs, mixing.labelled_domains(spark, sf_dir), mixing.TARGETS)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("secret masking", mask_secrets),
    ("domain mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus mixed from the table ``documents`` in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
    session.stop()
