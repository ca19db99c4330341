"""Display formats of measures and columns, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display patterns used by the semantic model.
WHOLE_NUMBER_FORMAT = "#,##0"
CURRENCY_FORMAT = "$ #,##0"
SHORT_NUMBER_FORMAT = "#,0"
PLAIN_NUMBER_FORMAT = "0"
DATE_FORMAT = "yyyy-mm-dd"
DATETIME_FORMAT = "yyyy-mm-dd hh:nn:ss"

# The same patterns in Spark's datetime pattern language ('mm' there is minutes).
_SPARK_DATE_PATTERNS = {
    DATE_FORMAT: "yyyy-MM-dd",
    DATETIME_FORMAT: "yyyy-MM-dd HH:mm:ss",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_whole_number(x: Column | str) -> Column:
    """``#,##0``: round half away from zero, comma thousands, no decimals."""
    return F.format_number(F.round(_col(x), 0), 0)


def format_currency(x: Column | str) -> Column:
    """``$ #,##0``: the whole-number form behind ``$ ``; a negative sign follows the ``$ ``."""
    return F.concat(F.lit("$ "), format_whole_number(x))


def format_measure(x: Column | str, pattern: str) -> Column:
    """Render a number with one of the model's measure format strings."""
    if pattern in (WHOLE_NUMBER_FORMAT, SHORT_NUMBER_FORMAT):
        return format_whole_number(x)
    if pattern == PLAIN_NUMBER_FORMAT:
        return F.replace(format_whole_number(x), F.lit(","))
    if pattern == CURRENCY_FORMAT:
        return format_currency(x)
    raise ValueError(f"unsupported number format {pattern!r}")


def format_date(d: Column | str, pattern: str = DATE_FORMAT) -> Column:
    """Render a date or timestamp with one of the model's date format strings."""
    try:
        spark_pattern = _SPARK_DATE_PATTERNS[pattern]
    except KeyError:
        raise ValueError(f"unsupported date format {pattern!r}") from None
    return F.date_format(_col(d), spark_pattern)


def id_to_flag(x: Column | str) -> Column:
    """Read an id as a flag: 0 is false, any other value true, NULL stays NULL."""
    return _col(x).cast("boolean")
