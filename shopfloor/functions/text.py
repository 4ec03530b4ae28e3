"""Normalisation of free-text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_shift(col: str = "shift") -> Column:
    """Shift compared without surrounding spaces or case; null stays null."""
    return F.lower(F.trim(F.col(col)))


def norm_batch(col: str = "material_batch") -> Column:
    """Material batch compared without surrounding spaces or case."""
    return F.upper(F.trim(F.col(col)))
