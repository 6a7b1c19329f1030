"""Small string and time expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_quotes(col: Column | str) -> Column:
    """Remove every single quote, as in track references like ``'TR...'``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "'", "")


def clip_text(col: Column | str, width: int = 40, null_text: str = "NULL") -> Column:
    """Text for display: values longer than ``width`` code points end in '...'."""
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    keep = width - 3
    clipped = F.when(F.length(c) > width, F.concat(F.substring(c, 1, keep), F.lit("..."))).otherwise(c)
    return F.coalesce(clipped, F.lit(null_text))


def utc_day(col: Column | str) -> Column:
    """Calendar day of a timestamp.  Naive timestamps are wall-clock UTC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)
