"""State, county and site codes, which senders write with or without leading zeros."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.values import any_of

STATE_WIDTH, COUNTY_WIDTH, SITE_WIDTH = 2, 3, 4
_FIPS = "[0-9]{1,3}"


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, never cut a longer code."""
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def site_id(state: Column, county: Column, site: Column) -> Column:
    """The site key: the three padded codes in a row, or null if one is missing."""
    key = F.concat_ws(
        "",
        zero_pad(state, STATE_WIDTH),
        zero_pad(county, COUNTY_WIDTH),
        zero_pad(site, SITE_WIDTH),
    )
    # Spelled this way, the null check that every join adds looks at the codes instead of building the key again.
    return F.when(state.isNotNull() & county.isNotNull() & site.isNotNull(), key)


def parse_fips(codes: Iterable[int | str]) -> list[int]:
    """Return the distinct numbers of state or county codes, refusing anything but one to three digits."""
    if isinstance(codes, str):
        raise ValueError(f"Expected a list of codes, got the text {codes!r}")
    texts = [str(code) for code in codes]
    if refused := [text for text in texts if not re.fullmatch(_FIPS, text)]:
        raise ValueError(
            f"State and county codes have one to three digits, got {refused}"
        )
    return sorted({int(text) for text in texts})


def is_fips(code: Column) -> Column:
    """The column form of the test in ``parse_fips``; false for null."""
    return code.isNotNull() & code.rlike(rf"^{_FIPS}\z")


def unpadded(code: Column) -> Column:
    """The code without leading zeros, so that all spellings of a number are equal; null if it is empty."""
    return F.when(code != "", F.ltrim(code, F.lit("0")))


def may_match_code(code: Column, others: Iterable[int | str]) -> Column:
    """A test that ``code`` passes if it equals one of the ``others`` but for leading zeros, as may a few more.

    Parquet can evaluate it itself and skip row groups without a match.
    """
    return any_of(
        code.endswith(ending)
        for ending in sorted({str(other).lstrip("0") for other in others})
    )


def code_in(code: Column, numbers: list[int]) -> Column:
    """Whether ``code`` spells one of ``numbers``, with any count of leading zeros."""
    return may_match_code(code, numbers) & unpadded(code).isin(
        [str(number).lstrip("0") for number in numbers]
    )
