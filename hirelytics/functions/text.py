"""Text cleaning as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: every Unicode White_Space character plus
# the information separators U+001C..U+001F, which Python's str.strip also
# removes.  (?U) makes \s follow Unicode; \z anchors at the very end.
EDGE_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"


def clean_text(col: Column | str) -> Column:
    """Null becomes ''; surrounding white space is removed; inner text is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_replace(c, EDGE_WHITESPACE, ""), F.lit(""))


def clean_field(col: Column | str) -> Column:
    """``clean_text`` of a column or of an array's element.  Texts between two visible ASCII
    characters have no white space at their edges, which is far cheaper to see than to
    search for.  The text is named several times, so it shouldn't be a long expression."""
    c = F.col(col) if isinstance(col, str) else col
    plain = (F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
             & F.is_valid_utf8(c))
    return F.when(plain, c).otherwise(clean_text(c))
