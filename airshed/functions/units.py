"""Unit conversion expressions for rows joined with the catalog's conversion factors.

A measurement times its unit's ``multiplier`` is in ppb (``basis`` volume), ppbC (carbon) or ug/m3 (mass).
The pollutant's ``n_carbon`` is ppbC per ppb, and its ``k_factor`` is ug/m3 per ppb.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Unit(StrEnum):
    """Supported target units for concentrations."""

    UG_M3 = "ug/m3"
    PPB = "ppb"
    PPM = "ppm"


def convert_concentration(measurement: Column, target_unit: Column) -> Column:
    """Convert a measurement to ``target_unit``; null if its unit is unknown or a required factor is missing.

    If the target unit is a literal, the optimizer prunes the other branches.
    """
    base_value = measurement * F.col("multiplier")
    basis = F.col("basis")
    ppb = (
        F.when(basis == "volume", base_value)
        .when(basis == "carbon", F.try_divide(base_value, "n_carbon"))
        .when(basis == "mass", F.try_divide(base_value, "k_factor"))
    )
    return (
        F.when(
            target_unit == Unit.UG_M3,
            F.when(basis == "mass", base_value).otherwise(ppb * F.col("k_factor")),
        )
        .when(target_unit == Unit.PPB, ppb)
        .when(target_unit == Unit.PPM, ppb / 1000)
    )


def conversion_error(target_unit: Column) -> Column:
    """Return the reason a row can't be converted, regardless of its measurement; null if it is convertible."""
    return F.when(F.col("basis").isNull(), "unknown_unit").when(
        convert_concentration(F.lit(1.0), target_unit).isNull(), "missing_factor"
    )
