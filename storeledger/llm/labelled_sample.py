"""A bounded sample of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 20_000
FOLDS = 5


def held_out() -> Column:
    """Whether a document is kept away from learning: one in ``FOLDS``, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def fitting_sample(labelled: DataFrame, limit: int = SAMPLE_DOCS) -> DataFrame:
    """At most ``limit`` rows that are not held out, the same ones in every run."""
    return labelled.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
