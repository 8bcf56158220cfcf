"""Text clean-up of raw species labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a raw label: space and tab.
LABEL_BLANKS = " \t"


def strip_blanks(col: Column | str) -> Column:
    """Remove spaces and tabs from both ends; inner characters are kept as they are."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(LABEL_BLANKS))


def label_key(col: Column | str) -> Column:
    """Matching key of a label: blanks stripped, then lower-cased.

    No other normalisation happens, so a non-breaking hyphen stays different
    from '-'.  An empty result stays empty (callers treat it as missing).
    """
    return F.lower(strip_blanks(col))
