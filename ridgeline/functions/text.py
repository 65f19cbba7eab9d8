"""Text normalisation for category values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(col: str | Column) -> Column:
    """Trimmed of surrounding white space and lower-cased, so case and spaces do not matter."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(" \t\n\r\v\f")))
