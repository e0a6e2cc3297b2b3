"""Hex quantity decoding as built-in column expressions (JVM-side, codegen friendly).

A node sends every quantity as hex text.  Decoding follows the indexer's
rules: one lower-case ``0x`` may be dropped, one ``+`` may follow, digits may
be either case and leading zeros are fine.  Anything else, and any value of
2^64 or more, decodes to 0; a null stays null.  Spark's bare ``conv`` gets
several of these wrong (it reads ``12zz`` as 18 and throws on overflow), so
the text is matched first and only the significant digits reach ``conv``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsmith.schemas import QUANTITY

# Well-formed quantity text: optional lower-case 0x, optional +, one or more hex digits.
# \z (not $) so that a trailing newline does not match.
VALID_HEX = r"^(?:0x)?\+?[0-9a-fA-F]+\z"
# The same shape, capturing the significant digits (leading zeros stripped).
SIGNIFICANT_DIGITS = r"^(?:0x)?\+?0*([0-9a-fA-F]*)\z"

MAX_UNIX_SECONDS = 4294967295  # the last second a 32-bit unsigned DateTime can hold (2106-02-07)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def significant_digits(text: Column | str) -> Column:
    """Hex digits without leading zeros; null when the text is not a quantity."""
    t = _col(text)
    return F.when(t.rlike(VALID_HEX), F.regexp_extract(t, SIGNIFICANT_DIGITS, 1))


def quantity_outcome(text: Column | str) -> Column:
    """'missing', 'invalid', 'overflow' or 'ok' for quantity text (null text is missing)."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(~t.rlike(VALID_HEX), F.lit("invalid"))
        .when(F.length(F.regexp_extract(t, SIGNIFICANT_DIGITS, 1)) > 16, F.lit("overflow"))
        .otherwise(F.lit("ok"))
    )


def decode_quantity(text: Column | str) -> Column:
    """Hex text to ``decimal(20,0)``: invalid or overflowing text gives 0, null stays null."""
    t = _col(text)
    digits = F.regexp_extract(t, SIGNIFICANT_DIGITS, 1)
    usable = t.rlike(VALID_HEX) & (F.length(digits) <= 16)
    # Empty digits (all zeros) give a null conv, read as 0; 16 digits never overflow conv.
    value = F.coalesce(F.conv(F.when(usable, digits), 16, 10).cast(QUANTITY), F.lit(0).cast(QUANTITY))
    return F.when(t.isNotNull(), value)


def decode_status(text: Column | str) -> Column:
    """True exactly when the text decodes to 1; null text stays null."""
    return decode_quantity(text) == F.lit(1).cast(QUANTITY)


def decode_block_time(text: Column | str) -> Column:
    """Hex Unix seconds to a UTC timestamp; values past 4294967295 (or invalid) give the epoch."""
    seconds = decode_quantity(text)
    in_range = F.when(seconds <= F.lit(MAX_UNIX_SECONDS).cast(QUANTITY), seconds).otherwise(F.lit(0).cast(QUANTITY))
    return F.timestamp_seconds(F.when(seconds.isNotNull(), in_range).cast("long"))


@F.pandas_udf(T.StringType())
def _hex_digits_to_decimal_text(digits: pd.Series) -> pd.Series:
    return digits.map(lambda d: None if d is None else str(int(d, 16)) if d else "0")


def exact_decimal_text(text: Column | str) -> Column:
    """Exact base-10 text of a well-formed quantity of any size (null when not well formed).

    Values below 2^64 stay inside the JVM; only wider ones, which are rare
    overflow rows, go through a vectorized Arrow UDF for arbitrary precision.
    """
    digits = significant_digits(text)
    return (
        F.when(digits.isNull(), F.lit(None).cast(T.StringType()))
        .when(digits == "", F.lit("0"))
        .when(F.length(digits) <= 16, F.conv(digits, 16, 10))
        .otherwise(_hex_digits_to_decimal_text(digits))
    )
