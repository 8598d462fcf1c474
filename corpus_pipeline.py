"""From crawled documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, data_dir) and works on everything that the one
before kept.  All but the last return the columns of ``docs``.  ``run`` writes
each stage's result as Parquet to the shared folder and reads it again, so that
a lost executor costs no more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm import decontamination, jobs, near_copies, near_lines, pieces, quality
from orderscope.session import shared_dir


def with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of each ``row`` with ``text`` beside it as the new text, and its length in ``n_chars``."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in columns))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = jobs.read(spark, data_dir, "labels").where(jobs.fold("doc_id", 3) != 1)
    model = quality.fit_quality(jobs.read(spark, data_dir, "documents"), labels)
    return quality.score_quality(docs, model).where("score >= 0.5").select("row.*").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, exactly or within a few edits."""
    return with_text(near_lines.remove_repeated_lines(docs), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.keep_one_per_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of benchmark items, and drop documents that consist mostly of them."""
    clean = decontamination.remove_leaks(docs, jobs.read(spark, data_dir, "benchmark"))
    return with_text(clean.select(F.struct("*").alias("row"), "text"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text, and the text that they decode to."""
    return jobs.encoded(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = jobs.read(spark, data_dir, "documents")
    folder = f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
