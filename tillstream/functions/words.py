"""Tokenization of product names and search keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"


def tokens(text: str | Column) -> Column:
    """Split text into lowercase tokens, in order: single Han characters and runs of other letters and digits."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )
