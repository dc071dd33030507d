"""Text normalisation of institution names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(c: Column | str, missing: str = "UNKNOWN") -> Column:
    """Trim, collapse inner runs of white space to one space and upper-case.

    Null (or a name that is only white space) becomes `missing`.
    """
    c = F.col(c) if isinstance(c, str) else c
    cleaned = F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(c.isNull(), F.lit(missing)).otherwise(cleaned)
