"""Column expressions that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lowered and every other character kept.

    ``lower`` also folds letters beyond ASCII, so only texts without any take that faster way.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def constant_rows(*rows: Column) -> Column:
    """Struct literals as rows: ``spark.range(1).select(constant_rows(...))``."""
    return F.inline(F.array(*rows))
