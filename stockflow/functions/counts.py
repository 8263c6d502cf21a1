"""Stock counts arrive as JSON numbers or as text; both become whole numbers here."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, optionally signed, with surrounding spaces allowed as in text counts.
_WHOLE = r"^\s*[-+]?[0-9]+\s*$"


def whole_number(raw: Column) -> Column:
    """Parse a count read as text (numbers are read as their JSON text) into a long.

    Null when the value is missing, fractional, non-numeric or out of range.
    """
    return F.when(raw.rlike(_WHOLE), F.trim(raw).try_cast("long"))


def coerce_stock(raw: Column) -> tuple[Column, Column]:
    """A stock count sent as a JSON number or as text: (count, bad).

    count is the whole number as a long; bad is true where the value is missing or is
    not a whole number (then count is null), so the row can be quarantined instead of
    stopping the read.
    """
    count = whole_number(raw)
    return count, count.isNull()
