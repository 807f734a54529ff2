"""Tests for state lookups, adjacency lists and region filters."""

import pytest

from airshed.operators.geography import (
    EXTENDED,
    STRICT,
    neighborhood_lists,
    neighborhood_members,
    region_codes,
)
from airshed.operators.selection import filter_region
from airshed.sources import us_defaults
from airshed.sources.text_files import read_adjacency, read_states
from tests.comparison import assert_same_rows
from tests.rows import make_observation, readings


@pytest.fixture(scope="module")
def members(spark):
    return neighborhood_members(
        us_defaults.states(spark), us_defaults.adjacency_lines(spark)
    )


def test_default_graph_sizes(members):
    assert_same_rows(
        members.groupBy("graph_name").count(),
        [(STRICT, 55 + 2 * 109), (EXTENDED, 55 + 2 * 109 + 57)],
    )


@pytest.mark.parametrize(
    ("state", "graph", "codes"),
    [
        (45, STRICT, "45 13 37"),
        ("045", EXTENDED, "45 01 11 13 21 37 47 51"),
        (11, STRICT, "11 24 51"),
        (2, EXTENDED, "02"),
    ],
)
def test_default_neighborhoods(members, state, graph, codes):
    assert region_codes(members, state, graph) == codes.split()


def test_unknown_state_is_rejected(members):
    with pytest.raises(ValueError, match="No state"):
        region_codes(members, 3)


def test_neighborhood_lists_from_custom_files(spark, tmp_path):
    (tmp_path / "states.txt").write_text("AA,01,FIRST\nBB,02,SECOND\nCC,03,THIRD\n")
    (tmp_path / "neighbors.txt").write_text("AA,BB\r\n\r\nBB,AA\r\nAA,CC,BB,CC,ZZ\r\n")
    states_df = read_states(spark, str(tmp_path / "states.txt"))
    adjacency_df = read_adjacency(spark, str(tmp_path / "neighbors.txt"), STRICT)
    assert_same_rows(
        neighborhood_lists(
            neighborhood_members(states_df, adjacency_df, [STRICT])
        ).drop("graph_name", "abbr"),
        [
            (["AA", "CC", "BB"], ["01", "03", "02"], ["FIRST", "THIRD", "SECOND"]),
            (["BB", "AA"], ["02", "01"], ["SECOND", "FIRST"]),
            (["CC"], ["03"], ["THIRD"]),
        ],
    )


def test_county_filter_matches_across_states_unless_filtered_by_state(spark):
    readings_df = readings(
        spark,
        [make_observation(site=site) for site in ("45-019-1", "1-19-2", "45-015-3")],
    )
    county_df = filter_region(readings_df, [19], "COUNTY")
    assert_same_rows(county_df.select("site_id"), [("450190001",), ("010190002",)])
    assert_same_rows(
        filter_region(county_df, ["45"]).select("site_id"), [("450190001",)]
    )
    assert filter_region(readings_df, None).count() == 3
    assert filter_region(readings_df, []).isEmpty()


@pytest.mark.parametrize(
    ("codes", "level"),
    [([19], "city"), (["1234"], "county"), ([-1], "state"), ([None], "state")],
)
def test_invalid_filters_are_rejected_before_reading_data(codes, level):
    with pytest.raises(ValueError):
        filter_region(None, codes, level)
