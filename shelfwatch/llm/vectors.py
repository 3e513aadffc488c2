"""Vectors as whole numbers, so that distances and means are exact and equal on every machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Squared distances of vectors with larger components would not fit 64 bits.
LARGEST = float(1 << 19)


def integer_vectors(df: DataFrame, column: str = "embedding", *others: str) -> DataFrame:
    """(vector, ...others) of the rows whose vector is complete; each component x becomes floor(256 * x).

    A vector is complete if it is not null, not empty and holds no null, NaN or infinite
    component, nor one of 2^19 or more in size.  Rows that are equal stay separate rows.
    """

    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x) < LARGEST, F.lit(False))

    whole = df.where(F.coalesce((F.size(column) > 0) & F.forall(column, usable), F.lit(False)))
    vector = F.transform(column, lambda x: F.floor(x.cast("double") * SCALE))
    return whole.select(vector.alias("vector"), *others)
