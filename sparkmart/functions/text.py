"""Text normalisation for grouping and matching keys.

Landed text carries stray spaces and tabs and varies in case. Spark's
`trim` removes only spaces, so keys are trimmed of all ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming: space, tab, LF, CR, VT, FF.
WHITESPACE = " \t\n\r\x0b\x0c"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: str | Column) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def norm_key(col: str | Column) -> Column:
    """Trimmed and lower-cased: the grouping key for free-text categories."""
    return F.lower(trimmed(col))


def upper_key(col: str | Column) -> Column:
    """Trimmed and upper-cased: for codes such as currencies and driver ids."""
    return F.upper(trimmed(col))
