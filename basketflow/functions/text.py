"""Text normalisation for search terms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark has no built-in for it); Arrow-batched."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def normalize_term(text: Column) -> Column:
    """NFC, lower-case, trim, and collapse inner runs of white space to one space."""
    lowered = F.lower(nfc(text))
    collapsed = F.regexp_replace(lowered, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
