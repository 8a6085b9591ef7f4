"""Aggregates shared by the reports.

The denominator of a rate is the group's total row count, including rows with a null or
unrecognised outcome. Mortality and survival rates can therefore sum to less than 1.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import column
from wardlens.functions.numbers import to_hundredths


class Outcome(NamedTuple):
    """An outcome defined by ``column`` exactly matching ``value``."""

    column: str
    value: str

    def flag(self) -> Column:
        """Return 1 if the row has this outcome and 0 otherwise, never null."""
        return column(self.column).eqNullSafe(self.value).cast("int")

    def total(self) -> Column:
        """Count the rows in a group that have this outcome."""
        return F.count_if(column(self.column) == self.value)

    def rate(self) -> Column:
        """Return the fraction of all rows in a group that have this outcome."""
        return F.avg(self.flag())


# Outcome values as they appear in the exports.
READMITTED = Outcome("readmission", "Yes")
DIED = Outcome("survived", "No")
SURVIVED = Outcome("survived", "Yes")
SUCCEEDED = Outcome("test_results", "Normal")

OUTCOME_COLUMNS = ("readmission", "survived", "test_results")

RATES = {
    "readmission_rate": READMITTED,
    "mortality_rate": DIED,
    "survival_rate": SURVIVED,
    "success_rate": SUCCEEDED,
}


def outcome_rates() -> list[Column]:
    """Return all four outcome rates, aliased to their names in ``RATES``."""
    return [outcome.rate().alias(name) for name, outcome in RATES.items()]


def exact_sum(value: Column | str) -> Column:
    """Sum in hundredths so that totals of whole-cent values do not depend on row order."""
    return F.sum(to_hundredths(value)) / 100


def exact_mean(value: Column | str) -> Column:
    """Compute the mean with a single division, so 10.01 and 10.02 give 10.015, which rounds up."""
    return F.try_divide(F.sum(to_hundredths(value)), F.count(column(value)) * 100.0)
