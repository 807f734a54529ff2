"""Tests for unit conversion."""

import pytest
from pyspark.errors import PySparkException

from airshed.functions.units import Unit
from airshed.operators.conversion import convert, require_known_units
from airshed.plans.inventory.extracts import convert_to_all_units
from tests.comparison import assert_same_rows
from tests.rows import make_observation, readings

BENZENE, UG_PER_PPB = "45201", 3.1965

# Expected ppb value for a benzene measurement of 12 in each source unit.
TWELVE_IN_PPB = {
    "Parts per million": 12_000.0,
    "pptm": 1200.0,
    "pphm": 120.0,
    "Parts per billion": 12.0,
    "Parts per billion Carbon": 2.0,
    "mg/m3": 12_000 / UG_PER_PPB,
    "Micrograms/cubic meter (LC)": 12 / UG_PER_PPB,
    "Micrograms/cubic meter (25 C)": 12 / UG_PER_PPB,
    "Nanograms/cubic meter (25 C)": 0.012 / UG_PER_PPB,
}


@pytest.mark.parametrize(
    ("unit", "per_ppb"), [(Unit.PPB, 1), (Unit.PPM, 0.001), (Unit.UG_M3, UG_PER_PPB)]
)
def test_converts_each_source_unit_to_each_target_unit(spark, catalog, unit, per_ppb):
    readings_df = readings(
        spark,
        [
            make_observation(value=12, parameter_code=BENZENE, unit_label=label)
            for label in TWELVE_IN_PPB
        ],
    )
    converted_df = convert(readings_df, catalog, unit, strict=True).select(
        "unit_label", "value", "unit"
    )
    assert_same_rows(
        converted_df,
        [(label, ppb * per_ppb, unit.value) for label, ppb in TWELVE_IN_PPB.items()],
    )


@pytest.mark.parametrize(
    ("parameter", "label", "target", "problem"),
    [
        ("88101", "ug/m3", "ppm", "missing_factor"),
        ("88101", "ppb", "ug/m3", "missing_factor"),
        ("42401", "ppbC", "ppb", "missing_factor"),
        ("42401", "Furlongs", "ppb", "unknown_unit"),
        ("42401", None, "ug/m3", "unknown_unit"),
    ],
)
def test_unsupported_conversion_returns_null_or_raises_in_strict_mode(
    spark, catalog, parameter, label, target, problem
):
    readings_df = readings(
        spark, [make_observation(parameter_code=parameter, unit_label=label)]
    )
    assert_same_rows(
        convert(readings_df, catalog, target).select("value", "unit_problem"),
        [(None, problem)],
    )
    with pytest.raises(
        PySparkException,
        match=f"{parameter} from '{label or 'null'}' to {target}: {problem}",
    ):
        convert(readings_df, catalog, target, strict=True).collect()


def test_particulates_convert_only_to_mass_concentration(spark, catalog):
    readings_df = readings(
        spark,
        [make_observation(value=-8.5, parameter_code="88101", unit_label="ug/m3")],
    )
    assert_same_rows(
        convert_to_all_units(readings_df, catalog).select("ugm3", "ppb", "ppm"),
        [(-8.5, None, None)],
    )
    with pytest.raises(PySparkException, match="missing_factor"):
        convert_to_all_units(readings_df, catalog, strict=True).collect()


def test_unknown_units_fail_only_for_selected_parameters(spark, catalog):
    readings_df = readings(
        spark,
        [
            make_observation(),
            make_observation(parameter_code="44201", unit_label="Furlongs"),
        ],
    )
    require_known_units(readings_df, catalog, ["42401"])
    with pytest.raises(ValueError, match="Furlongs"):
        require_known_units(readings_df, catalog, ["42401", "44201"])
