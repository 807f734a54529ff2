"""The two averaging periods in which readings are reported."""

from enum import StrEnum


class Period(StrEnum):
    HOURLY = "hourly"
    DAILY = "daily"

    @property
    def measure(self) -> str:
        """The observation column that holds the measurement."""
        return "sample_measurement" if self is Period.HOURLY else "arithmetic_mean"
