"""Clean a corpus for training: toxicity, line dedup, near-dedup, decontamination and mixing.

Each stage takes (spark, docs, data folder) and works on all that the stage
before it kept. ``run`` writes each stage's documents as Parquet to the shared
checkpoint folder and reads them again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, near_duplicates, queries, site_lines, toxicity
from cohortlab.llm.texts import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.7 or more."""
    model = toxicity.learn_toxicity(docs, queries.read(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur over a source; ``n_chars`` follows the text."""
    return _recount(site_lines.drop_site_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages and drop documents that mostly consist of them."""
    return _recount(decontamination.decontaminate(docs, queries.read(spark, data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the training mix takes; ``copies`` says how often each is repeated.

    The texts stay out of the sampling and join its result once, by row.
    """
    rows = Workspace(spark).store(docs.withColumn("__row", F.monotonically_increasing_id()))
    figures = ["size", "source_size", "target", "copies"]
    taken = queries.take_mix(rows, keep=["__row"]).filter("copies > 0").select("__row", *figures)
    return rows.drop(*figures).join(taken, "__row").drop("__row")


def _recount(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_site_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the mix with its cleaned texts."""
    workspace = Workspace(spark)
    docs = queries.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, data_dir))
    return docs
