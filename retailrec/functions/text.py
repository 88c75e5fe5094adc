"""Column expressions for article IDs and catalogue text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    lpad,
)

ARTICLE_ID_WIDTH = 10
UNKNOWN_TEXT = "unknown"

# Every character with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def pad_id(column: Column | str, width: int = ARTICLE_ID_WIDTH) -> Column:
    """Restore the leading zeros that spreadsheets drop. Longer IDs are never truncated."""
    return lpad(column, greatest(length(column), lit(width)), "0")


def normalise_text(column: Column | str) -> Column:
    """Trim Unicode whitespace and convert to lowercase; null becomes ``unknown``."""
    return coalesce(lower(btrim(column, lit(WHITE_SPACE))), lit(UNKNOWN_TEXT))


def named(column_name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + column_name.replace("`", "``") + "`")
