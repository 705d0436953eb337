"""Bounded, repeatable samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int, doc_id: str = "doc_id") -> Column:
    """True where the checksum of the id, as text, leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str, unseen: Column, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents outside ``unseen``, drawn by a hash of the id.

    Null labels and null texts are left out. Of labels that repeat for one id, the largest counts.
    """
    ids = (labels.where(F.col(label).isNotNull() & ~unseen).groupBy("doc_id").agg(F.max(label).alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(ids), "doc_id").select("text", "label")
