"""State neighbourhoods built from adjacency lists, where each line names a state followed by its neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.codes import code_in, may_match_code, parse_fips
from airshed.operators.joins import broadcast_if_small, join_skewed_lookup

EXTENDED, STRICT = "extended", "strict"
GRAPHS = (EXTENDED, STRICT)


def neighborhood_members(
    states: DataFrame, adjacency_lines: DataFrame, graphs: Sequence[str] = GRAPHS
) -> DataFrame:
    """Return one row per graph, state (``abbr``, ``fips``) and neighbourhood member, including the state itself.

    Only the last line for each state is used, unknown entries are dropped, and ``place`` is the member's position in
    that line. Edges are directed: A listing B as a neighbour doesn't make A a neighbour of B.
    """
    if unknown := set(graphs) - set(GRAPHS):
        raise ValueError(f"The graphs are {GRAPHS}, got {sorted(unknown)}")
    entries = F.split("line_text", ",")
    last_lines = adjacency_lines.groupBy("graph_name", entries[0].alias("abbr")).agg(
        F.max_by(entries, "line_no").alias("entries")
    )
    edges = (
        states.select(
            F.explode(F.lit(list(graphs))).alias("graph_name"), "abbr", "fips"
        )
        .join(broadcast_if_small(last_lines), ["graph_name", "abbr"], "left")
        .select(
            "*",
            F.posexplode(F.coalesce("entries", F.array("abbr"))).alias(
                "place", "member"
            ),
        )
        .groupBy("graph_name", "abbr", "fips", "member")
        .agg(F.min("place").alias("place"))
    )
    state_lookup = states.selectExpr(
        "abbr AS member", "fips AS member_fips", "state_name AS member_name"
    )
    return edges.join(broadcast_if_small(state_lookup), "member")


def neighborhood_lists(members: DataFrame) -> DataFrame:
    """Aggregate each neighbourhood into parallel arrays of abbreviations, FIPS codes and names, the state first."""
    sorted_members = F.array_sort(
        F.collect_list(F.struct("place", "member", "member_fips", "member_name"))
    )
    return (
        members.groupBy("graph_name", "abbr")
        .agg(sorted_members.alias("members"))
        .select(
            "graph_name",
            "abbr",
            F.col("members.member").alias("abbrs"),
            F.col("members.member_fips").alias("fips_codes"),
            F.col("members.member_name").alias("state_names"),
        )
    )


def filter_neighborhood(
    readings: DataFrame, members: DataFrame, state: int | str
) -> DataFrame:
    """Keep the readings of a state and its neighbours, once for each ``graph_name`` that includes them."""
    region = members.filter(code_in(F.col("fips"), parse_fips([state])))
    codes = [member.member_fips for member in region.select("member_fips").collect()]
    candidates = readings.filter(may_match_code(F.col("state_code"), codes))
    return join_skewed_lookup(
        candidates,
        region.selectExpr("graph_name", "member_fips AS state_fips"),
        ["state_fips"],
    )


def region_codes(
    members: DataFrame, state: int | str, graph: str = EXTENDED
) -> list[str]:
    """Return the FIPS codes of a state followed by its neighbours, in the format ``filter_region`` expects."""
    region = members.filter(
        code_in(F.col("fips"), parse_fips([state])) & (F.col("graph_name") == graph)
    )
    if not (member_rows := sorted(region.select("place", "member_fips").collect())):
        raise ValueError(f"No state has the code {state!r}")
    return [member.member_fips for member in member_rows]
