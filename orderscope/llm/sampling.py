"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_docs(docs: DataFrame, labels: DataFrame, label: str, rows: int, text: str = "text",
                  doc_id: str = "doc_id") -> DataFrame:
    """Texts (``text``) with their ``label`` (0 or 1) for at most ``rows`` labelled documents.

    The sample is drawn evenly by a hash of the id and is the same on every
    run.  It is small, so it is broadcast and the texts aren't shuffled.
    Rows without an id or a label take no part; of repeated ids one counts.
    """
    known = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1))
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(rows))
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id").select("label", "text")
