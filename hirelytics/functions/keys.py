"""Integer keys from submitted text, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid key: optional sign, then ASCII digits only (leading zeros allowed).
INT_KEY_PATTERN = r"^[+-]?[0-9]+$"


def int_key_value(cleaned: Column) -> Column:
    """The 32-bit value of cleaned key text, or null when the text is blank,
    not a plain signed integer, or out of the 32-bit range."""
    return F.when(cleaned.rlike(INT_KEY_PATTERN),
                  cleaned.try_cast("int").cast("bigint"))


def int_key_ok(cleaned: Column) -> Column:
    """True when cleaned key text is blank or a valid 32-bit integer."""
    return (cleaned == "") | int_key_value(cleaned).isNotNull()


def reference_key(cleaned: Column) -> Column:
    """A department or job reference: blank means id 0."""
    return F.when(cleaned == "", F.lit(0).cast("bigint")).otherwise(int_key_value(cleaned))
