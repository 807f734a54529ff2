"""Default lookup tables for United States data, used when the caller provides none."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.catalog import Catalog
from airshed.operators.geography import EXTENDED, STRICT
from airshed.sources import schemas

# Parameter code, name, ug/m3 per ppb, and carbon atom count. Factors assume air at 25 C, except SO2 (0 C).
POLLUTANTS = (
    ("42101", "CO", 1.14626, None),
    ("42401", "SO2", 2.860, None),
    ("42600", "NOy", 1.88288, None),
    ("42602", "NO2", 1.88269, None),
    ("42603", "NOX", 1.88288, None),
    ("43218", "1,3-BUTADIENE", 2.213604, 4),
    ("43502", "FORMALDEHYDE", 1.22892, 1),
    ("43503", "ACETALDEHYDE", 1.80277, 2),
    ("43505", "ACROLEIN", 2.294157, 3),
    ("43509", "ACROLEIN", 2.294157, 3),
    ("44201", "O3", 1.9643158, None),
    ("45201", "BENZENE", 3.1965, 6),
    ("81102", "PM10", None, None),
    ("88101", "PM25", None, None),
    ("88305", "OC25", None, None),
    ("88307", "EC25", None, None),
    ("88320", "OC25", None, None),
    ("88321", "EC25", None, None),
    ("88403", "SO4", None, None),
    ("88501", "PM25", None, None),
    ("88502", "PM25", None, None),
)

# Maps each short unit name to its basis and its multiplier to ppb (volume), ppbC (carbon) or ug/m3 (mass).
SHORT_UNITS = {
    "ppm": ("volume", 1000.0),
    "pptm": ("volume", 100.0),
    "pphm": ("volume", 10.0),
    "ppb": ("volume", 1.0),
    "ppbC": ("carbon", 1.0),
    "mg/m3": ("mass", 1000.0),
    "ug/m3": ("mass", 1.0),
    "ng/m3": ("mass", 0.001),
}

# Maps the unit labels used in data files to short unit names.
LONG_LABELS = {
    "Parts per million": "ppm",
    "Parts per billion": "ppb",
    "Parts per billion Carbon": "ppbC",
    "Micrograms/cubic meter (LC)": "ug/m3",
    "Micrograms/cubic meter (25 C)": "ug/m3",
    "Nanograms/cubic meter (25 C)": "ng/m3",
}

# Abbreviation, FIPS code and name of the states and territories.
STATES = [
    ("AL", "01", "ALABAMA"),
    ("AK", "02", "ALASKA"),
    ("AZ", "04", "ARIZONA"),
    ("AR", "05", "ARKANSAS"),
    ("CA", "06", "CALIFORNIA"),
    ("CO", "08", "COLORADO"),
    ("CT", "09", "CONNECTICUT"),
    ("DE", "10", "DELAWARE"),
    ("DC", "11", "DISTRICT OF COLUMBIA"),
    ("FL", "12", "FLORIDA"),
    ("GA", "13", "GEORGIA"),
    ("HI", "15", "HAWAII"),
    ("ID", "16", "IDAHO"),
    ("IL", "17", "ILLINOIS"),
    ("IN", "18", "INDIANA"),
    ("IA", "19", "IOWA"),
    ("KS", "20", "KANSAS"),
    ("KY", "21", "KENTUCKY"),
    ("LA", "22", "LOUISIANA"),
    ("ME", "23", "MAINE"),
    ("MD", "24", "MARYLAND"),
    ("MA", "25", "MASSACHUSETTS"),
    ("MI", "26", "MICHIGAN"),
    ("MN", "27", "MINNESOTA"),
    ("MS", "28", "MISSISSIPPI"),
    ("MO", "29", "MISSOURI"),
    ("MT", "30", "MONTANA"),
    ("NE", "31", "NEBRASKA"),
    ("NV", "32", "NEVADA"),
    ("NH", "33", "NEW HAMPSHIRE"),
    ("NJ", "34", "NEW JERSEY"),
    ("NM", "35", "NEW MEXICO"),
    ("NY", "36", "NEW YORK"),
    ("NC", "37", "NORTH CAROLINA"),
    ("ND", "38", "NORTH DAKOTA"),
    ("OH", "39", "OHIO"),
    ("OK", "40", "OKLAHOMA"),
    ("OR", "41", "OREGON"),
    ("PA", "42", "PENNSYLVANIA"),
    ("RI", "44", "RHODE ISLAND"),
    ("SC", "45", "SOUTH CAROLINA"),
    ("SD", "46", "SOUTH DAKOTA"),
    ("TN", "47", "TENNESSEE"),
    ("TX", "48", "TEXAS"),
    ("UT", "49", "UTAH"),
    ("VT", "50", "VERMONT"),
    ("VA", "51", "VIRGINIA"),
    ("WA", "53", "WASHINGTON"),
    ("WV", "54", "WEST VIRGINIA"),
    ("WI", "55", "WISCONSIN"),
    ("WY", "56", "WYOMING"),
    ("AS", "60", "AMERICAN SAMOA"),
    ("GU", "66", "GUAM"),
    ("PR", "72", "PUERTO RICO"),
    ("VI", "78", "VIRGIN ISLANDS"),
]

# Maps each state to the states it borders.
BORDERING_STATES = {
    "AL": ["FL", "GA", "MS", "TN"],
    "AR": ["LA", "MO", "MS", "OK", "TN", "TX"],
    "AZ": ["CA", "CO", "NM", "NV", "UT"],
    "CA": ["AZ", "NV", "OR"],
    "CO": ["AZ", "KS", "NE", "NM", "OK", "UT", "WY"],
    "CT": ["MA", "NY", "RI"],
    "DC": ["MD", "VA"],
    "DE": ["MD", "NJ", "PA"],
    "FL": ["AL", "GA"],
    "GA": ["AL", "FL", "NC", "SC", "TN"],
    "IA": ["IL", "MN", "MO", "NE", "SD", "WI"],
    "ID": ["MT", "NV", "OR", "UT", "WA", "WY"],
    "IL": ["IA", "IN", "KY", "MO", "WI"],
    "IN": ["IL", "KY", "MI", "OH"],
    "KS": ["CO", "MO", "NE", "OK"],
    "KY": ["IL", "IN", "MO", "OH", "TN", "VA", "WV"],
    "LA": ["AR", "MS", "TX"],
    "MA": ["CT", "NH", "NY", "RI", "VT"],
    "MD": ["DC", "DE", "PA", "VA", "WV"],
    "ME": ["NH"],
    "MI": ["IN", "OH", "WI"],
    "MN": ["IA", "ND", "SD", "WI"],
    "MO": ["AR", "IA", "IL", "KS", "KY", "NE", "OK", "TN"],
    "MS": ["AL", "AR", "LA", "TN"],
    "MT": ["ID", "ND", "SD", "WY"],
    "NC": ["GA", "SC", "TN", "VA"],
    "ND": ["MN", "MT", "SD"],
    "NE": ["CO", "IA", "KS", "MO", "SD", "WY"],
    "NH": ["MA", "ME", "VT"],
    "NJ": ["DE", "NY", "PA"],
    "NM": ["AZ", "CO", "OK", "TX", "UT"],
    "NV": ["AZ", "CA", "ID", "OR", "UT"],
    "NY": ["CT", "MA", "NJ", "PA", "VT"],
    "OH": ["IN", "KY", "MI", "PA", "WV"],
    "OK": ["AR", "CO", "KS", "MO", "NM", "TX"],
    "OR": ["CA", "ID", "NV", "WA"],
    "PA": ["DE", "MD", "NJ", "NY", "OH", "WV"],
    "RI": ["CT", "MA"],
    "SC": ["GA", "NC"],
    "SD": ["IA", "MN", "MT", "ND", "NE", "WY"],
    "TN": ["AL", "AR", "GA", "KY", "MO", "MS", "NC", "VA"],
    "TX": ["AR", "LA", "NM", "OK"],
    "UT": ["AZ", "CO", "ID", "NM", "NV", "WY"],
    "VA": ["DC", "KY", "MD", "NC", "TN", "WV"],
    "VT": ["MA", "NH", "NY"],
    "WA": ["ID", "OR"],
    "WI": ["IA", "IL", "MI", "MN"],
    "WV": ["KY", "MD", "OH", "PA", "VA"],
    "WY": ["CO", "ID", "MT", "NE", "SD", "UT"],
}

# Non-bordering states included in each state's extended neighbourhood. These edges are directed.
NEARBY_STATES = {
    "CA": ["ID", "UT"],
    "CT": ["ME", "NH", "VT"],
    "DC": ["KY", "NC", "TN", "WV"],
    "DE": ["DC", "VA"],
    "FL": ["MS", "SC"],
    "KY": ["DC"],
    "LA": ["AL", "OK"],
    "ME": ["CT", "MA", "NY", "RI", "VT"],
    "MI": ["IL", "PA"],
    "MN": ["IL", "NE"],
    "NC": ["DC"],
    "ND": ["IA", "NE", "WY"],
    "NH": ["CT", "NY", "RI"],
    "NJ": ["CT", "DC", "VA"],
    "OR": ["MT"],
    "RI": ["ME", "NH", "NY", "VT"],
    "SC": ["AL", "DC", "KY", "TN", "VA"],
    "TN": ["DC"],
    "TX": ["CO", "KS", "MO"],
    "VT": ["CT", "ME", "RI"],
    "WA": ["CA", "MT", "NV"],
    "WI": ["IN"],
    "WV": ["DC"],
}


def catalog(spark: SparkSession) -> Catalog:
    """Build the default pollutant catalog, listing each unit under both its long labels and its short name."""
    labels = LONG_LABELS | {unit: unit for unit in SHORT_UNITS}
    units = [(label, unit, *SHORT_UNITS[unit]) for label, unit in labels.items()]
    return Catalog(
        _table(spark, POLLUTANTS, schemas.POLLUTANTS_SCHEMA),
        _table(spark, units, schemas.UNIT_LABELS_SCHEMA),
    )


def states(spark: SparkSession) -> DataFrame:
    return _table(spark, STATES, schemas.STATE_CODES_SCHEMA)


def adjacency_lines(spark: SparkSession) -> DataFrame:
    """Return the strict and extended adjacency lists, with each state's neighbours in alphabetical order."""
    extended = {
        state: sorted([*borders, *NEARBY_STATES.get(state, [])])
        for state, borders in BORDERING_STATES.items()
    }
    lines = [
        (graph, ",".join([state, *neighbors]))
        for graph, adjacency in ((STRICT, BORDERING_STATES), (EXTENDED, extended))
        for state, neighbors in adjacency.items()
    ]
    return _table(
        spark,
        [(line_no, *line) for line_no, line in enumerate(lines)],
        schemas.ADJACENCY_LINES_SCHEMA,
    )


def _table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow, so the planner knows its size and can broadcast it."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), schema=schema)
    )
