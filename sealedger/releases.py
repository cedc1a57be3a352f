"""Releases of the emissions model's report layout, and the fact-table layout.

A release fixes which columns a worksheet carries and which categorical values
it may hold.  Release ``20250304`` added the battery and shore-power energy
columns and a few vocabulary values; release ``20241128`` is the older layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

OLD_RELEASE = "20241128"
NEW_RELEASE = "20250304"
RELEASES = (OLD_RELEASE, NEW_RELEASE)
DEFAULT_RELEASE = NEW_RELEASE

# The ten categorical sheet columns checked against closed vocabularies.
CATEGORICAL_COLUMNS = (
    "gt_group",
    "vessel_type",
    "phase",
    "voyage_type",
    "maritime_borders_norwegian_economic_zone_area_name",
    "management_plan_marine_areas_area_name_norwegian",
    "municipality_name",
    "county_name",
    "municipality_voyage_type",
    "version",
)

# Measures, in sheet order.  The two battery columns exist from release 20250304 on.
NEW_ONLY_COLUMNS = ("sum_kwh_battery", "sum_kwh_shore_power")
MEASURE_COLUMNS = (
    "sum_seconds",
    "sum_kwh",
    "sum_kwh_battery",
    "sum_kwh_shore_power",
    "sum_fuel",
    "sum_co2",
    "sum_nmvoc",
    "sum_co",
    "sum_ch4",
    "sum_n2o",
    "sum_sox",
    "sum_pm10",
    "sum_pm2_5",
    "sum_nox",
    "sum_bc",
    "sum_co2e",
    "distance_kilometers",
)

# The 30 worksheet columns of release 20250304, in sheet order.
SHEET_COLUMNS = (
    "year",
    "year_month",
    *CATEGORICAL_COLUMNS[:-1],
    *MEASURE_COLUMNS,
    "version",
    "timestamp_utc_generated",
)

# Fact table: the sheet columns with ``month`` in place of ``year_month`` and the
# municipality number appended.
FACT_COLUMNS = (
    "year",
    "month",
    *CATEGORICAL_COLUMNS[:-1],
    *MEASURE_COLUMNS,
    "version",
    "timestamp_utc_generated",
    "municipality_number",
)


def _type_of(name: str) -> T.DataType:
    if name == "year":
        return T.ShortType()
    if name == "month":
        return T.ByteType()
    if name in MEASURE_COLUMNS:
        return T.DoubleType()
    if name == "timestamp_utc_generated":
        return T.TimestampType()
    return T.StringType()


FACT_SCHEMA = T.StructType([T.StructField(c, _type_of(c), True) for c in FACT_COLUMNS])


def check_release(release: str) -> str:
    """Return ``release`` when it is known, else raise ``ValueError``."""
    if release not in RELEASES:
        raise ValueError(f"unknown release {release!r}; expected one of {', '.join(RELEASES)}")
    return release


def sheet_columns(release: str) -> tuple[str, ...]:
    """The worksheet column set of a release, in sheet order."""
    check_release(release)
    if release == OLD_RELEASE:
        return tuple(c for c in SHEET_COLUMNS if c not in NEW_ONLY_COLUMNS)
    return SHEET_COLUMNS


def fact_type(name: str) -> T.DataType:
    """The Spark type of a fact-table column."""
    return _type_of(name)
