"""Column expressions shared by the operators."""

from petroframe.functions.numeric import away, even, xavg, xsum, pct_change
from petroframe.functions.text import blank_to_null, has_text, is_blank

__all__ = ["away", "even", "xavg", "xsum", "pct_change", "blank_to_null", "has_text", "is_blank"]
