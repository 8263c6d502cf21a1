"""Fixed-width text for reports read by a person."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_width(value: Column, width: int, missing: str | None = None) -> Column:
    """Render ``value`` padded with spaces and cut to ``width`` characters.

    A null value is shown as ``missing``. Widths count characters, not bytes.
    """
    text = value.cast("string")
    if missing is not None:
        text = F.coalesce(text, F.lit(missing))
    return F.rpad(text, width, " ")
