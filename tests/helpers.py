"""Small made-up deliveries for tests.  Names and numbers are invented."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sealedger.releases import NEW_RELEASE, OLD_RELEASE, SHEET_COLUMNS, sheet_columns

NEW_HEADER = list(SHEET_COLUMNS)
OLD_HEADER = list(sheet_columns(OLD_RELEASE))

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

ROW_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("sheet_row", T.IntegerType())]
    + [
        T.StructField(
            c,
            T.IntegerType()
            if c == "year"
            else T.TimestampType()
            if c == "timestamp_utc_generated"
            else T.DoubleType()
            if c.startswith("sum_") or c == "distance_kilometers"
            else T.StringType(),
        )
        for c in SHEET_COLUMNS
    ]
)

# A made-up closed vocabulary: (column, [values of the old release], [values added later]).
VOCAB = [
    ("gt_group", ["Unknown", "gt1, 0-399", "gt9, >=100 000"], []),
    ("vessel_type", ["Cruise", "Offshore", "Passasjer"], []),
    ("phase", ["Anchor", "Maneuver", "Node (berth)"], ["Fishing"]),
    ("voyage_type", ["Berthed", "Domestic", "Transitt"], ["NCS_Facility_Proximate"]),
    ("maritime_borders_norwegian_economic_zone_area_name", ["Sone A", "Sone B"], []),
    ("management_plan_marine_areas_area_name_norwegian", ["Hav A", "Hav B"], []),
    ("municipality_name", ["Vik (1001)", "Nesøy (1516)", "Nesøy (1819)", "Lindvik (3420)", "Kvitøyane", "Oslovik (0301)"], ["Lindvik (3115)"]),
    ("county_name", ["Fylke A", "Fylke B"], []),
    ("municipality_voyage_type", ["Berthed", "Local", "Transit"], []),
    ("version", ["v1.5.0"], ["v1.7.0"]),
]


def vocabulary(spark: SparkSession) -> DataFrame:
    rows = []
    for column, old, new in VOCAB:
        for i, v in enumerate(old + new):
            rows.append((column, v, i, OLD_RELEASE if i < len(old) else NEW_RELEASE))
    return spark.createDataFrame(rows, "column_name string, value string, ordinal smallint, since_release string")


STAMP = dt.datetime(2025, 3, 4, 12, 0, 0)


def listing(spark: SparkSession, files: list[tuple]) -> DataFrame:
    """files: (file_id, path, header) or (file_id, path, header, modified_at)."""
    rows = []
    for f in files:
        fid, path, header = f[:3]
        when = f[3] if len(f) > 3 else STAMP + dt.timedelta(minutes=fid)
        rows.append((fid, path, 100, when, ["Data"] if header else [], header))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def row(file_id: int, sheet_row: int, **values) -> tuple:
    """A decoded row; unspecified columns get ordinary valid values."""
    base = {
        "year": 2024,
        "year_month": "2024-05",
        "gt_group": "Unknown",
        "vessel_type": "Cruise",
        "phase": "Anchor",
        "voyage_type": "Berthed",
        "maritime_borders_norwegian_economic_zone_area_name": "Sone A",
        "management_plan_marine_areas_area_name_norwegian": "Hav A",
        "municipality_name": "Vik (1001)",
        "county_name": "Fylke A",
        "municipality_voyage_type": "Berthed",
        "version": "v1.5.0",
        "timestamp_utc_generated": STAMP,
    }
    for c in SHEET_COLUMNS:
        if c.startswith("sum_") or c == "distance_kilometers":
            base[c] = 1.0
    base.update(values)
    return (file_id, sheet_row, *[base[c] for c in SHEET_COLUMNS])


def rows(spark: SparkSession, data: list[tuple]) -> DataFrame:
    return spark.createDataFrame(data, ROW_SCHEMA)


def multiset(df: DataFrame):
    """The rows of ``df`` as a multiset, for order-free comparison."""
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())
