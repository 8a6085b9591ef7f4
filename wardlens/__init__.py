"""Spark analytics for hospital admission records."""

from wardlens.operators.cleaning import (
    BASIC,
    DISPLAY,
    FULL,
    RECENT,
    SIGNED,
    CleaningRules,
    clean,
)
from wardlens.operators.cohorts import cohort
from wardlens.sources.exports import read_admissions
from wardlens.sources.store import Store

__all__ = [
    "BASIC",
    "DISPLAY",
    "FULL",
    "RECENT",
    "SIGNED",
    "CleaningRules",
    "Store",
    "clean",
    "cohort",
    "read_admissions",
]
