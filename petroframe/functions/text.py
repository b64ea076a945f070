"""Text predicates and clean-up for free-text cause and description columns."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Leading or trailing white space, including the no-break space (U+00A0).
_EDGE_SPACE = r"(?U)^[\s\u00A0]+|[\s\u00A0]+$"
# Any other character; the search stops at the first one.
_NOT_SPACE = r"(?U)[^\s\u00A0]"


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def blank_to_null(x: Column | str) -> Column:
    """The empty string becomes NULL; any other text is kept exactly."""
    c = _col(x)
    return F.when(c != "", c)


def has_text(x: Column | str) -> Column:
    """True when the value is neither NULL nor the empty string."""
    c = _col(x)
    return c.isNotNull() & (c != "")


def is_blank(x: Column | str) -> Column:
    """True when the value is NULL, empty or only white space."""
    c = _col(x)
    return c.isNull() | ~c.rlike(_NOT_SPACE)


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form, so composed and decomposed accents compare equal."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def canonical_cause(x: Column | str) -> Column:
    """Cause text in NFC form, without surrounding white space, lower-cased.

    Spark has no built-in Unicode normalisation, so NFC runs as an
    Arrow-batched pandas function; callers apply it after reducing rows to
    distinct cause values. Trimming and lower-casing stay JVM-side.
    """
    return _tidy(nfc(_col(x)))


def _tidy(x: Column) -> Column:
    return F.lower(F.regexp_replace(x, _EDGE_SPACE, ""))


@pandas_udf(ArrayType(StringType()))
def nfc_each(s: pd.Series) -> pd.Series:
    """Unicode NFC form of every text of an array."""
    return s.map(lambda texts: [unicodedata.normalize("NFC", t) for t in texts])


def canonical_causes(x: Column | str) -> Column:
    """The distinct causes of an array without NULLs, each as in `canonical_cause`, in code-point order."""
    return F.array_sort(F.array_distinct(F.transform(nfc_each(_col(x)), _tidy)))
