"""Aggregate expressions with deterministic tie-breaking."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def top_label_by_score(label: str, score: str) -> Column:
    """Return the group's highest-scoring non-null label; ties go to the lowest by code point."""
    candidate = struct((-col(score)).alias("deficit"), col(label).alias("label"))
    return F.min(when(col(label).isNotNull(), candidate))["label"]
