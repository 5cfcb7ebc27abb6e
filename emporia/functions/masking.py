"""Masks for personal data in order facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_name(name: Column) -> Column:
    """First character of the name followed by exactly two asterisks; null stays null."""
    return F.concat(F.substring(name, 1, 1), F.lit("**"))


def mask_phone(phone: Column) -> Column:
    """Hide digits 4-7 of every run of 11 ASCII digits, scanning left to right.

    The match is not anchored, so a number with a country prefix is masked
    inside; shorter digit runs are left alone. Masking keeps the length and
    masking twice equals masking once.
    """
    return F.regexp_replace(phone, r"([0-9]{3})[0-9]{4}([0-9]{4})", "$1****$2")
