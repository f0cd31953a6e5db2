"""Money formatting for labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_text(amount: Column) -> Column:
    """Comma thousands separators and two decimals ('1,450.50'); empty for NULL."""
    return F.coalesce(F.format_number(amount, 2), F.lit(""))
