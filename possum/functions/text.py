"""Text helpers: Unicode NFC, whitespace tidying, phone and e-mail keys.

Spark SQL has no Unicode normalisation function, so NFC is the one
Arrow-batched pandas UDF here; everything else stays JVM-side.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(col: Column | str) -> Column:
    """Unicode NFC form of a string column (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    # Pure-ASCII strings are already NFC; skip the Python round trip for them.
    return F.when(c.rlike("^[\\x00-\\x7F]*$"), c).otherwise(_nfc(c))


def squeeze_spaces(col: Column) -> Column:
    """Trim outer white space and make inner runs of it one space."""
    return F.regexp_replace(F.regexp_replace(col, "\\s+", " "), "^ | $", "")


def tidy(col: Column | str) -> Column:
    """NFC, trimmed, white-space runs made one space; case kept."""
    return squeeze_spaces(nfc(col))


def title_words(col: Column) -> Column:
    """Each space-separated word with its first letter upper case, the rest lower."""
    return F.initcap(F.lower(col))


def phone_key(col: Column | str) -> Column:
    """Digits only; an 11-digit number starting 84 becomes 0...; NULL unless 10 digits."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, "[^0-9]", "")
    local = F.when((F.length(digits) == 11) & digits.startswith("84"),
                   F.concat(F.lit("0"), F.substring(digits, 3, 9))).otherwise(digits)
    return F.when(F.length(local) == 10, local)


def email_key(col: Column | str) -> Column:
    """Trimmed and lower-cased; empty becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    e = F.lower(F.trim(c))
    return F.when(F.length(e) > 0, e)
