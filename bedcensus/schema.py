"""Column names, types and keys for the warehouse tables and source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

DECIMAL = "decimal(18,6)"

PK = "hospital_pk"
WEEK = "collection_week"
RECORD_DATE = "record_date"
RATING = "quality_rating"
POINT = "geocoded_hospital_address"

# The eight seven-day averages in a weekly report. The feed and the bed table use the same column names.
ADULT_BEDS = "all_adult_hospital_beds_7_day_avg"
PED_BEDS = "all_pediatric_inpatient_beds_7_day_avg"
ADULT_USED = "all_adult_hospital_inpatient_bed_occupied_7_day_avg"
PED_USED = "all_pediatric_inpatient_bed_occupied_7_day_avg"
ICU_BEDS = "total_icu_beds_7_day_avg"
ICU_USED = "icu_beds_used_7_day_avg"
COVID_USED = "inpatient_beds_used_covid_7_day_avg"
COVID_ICU = "staffed_icu_adult_patients_confirmed_covid_7_day_avg"
MEASURES = (
    ADULT_BEDS,
    PED_BEDS,
    ADULT_USED,
    PED_USED,
    ICU_BEDS,
    ICU_USED,
    COVID_USED,
    COVID_ICU,
)

HHS = "hhs"
CMS = "cms"

# Hospital attributes that each feed may write. Shared attributes are last-write-wins.
SHARED_ATTRIBUTES = ("hospital_name", "address", "city", "state", "zip")
HHS_ATTRIBUTES = (*SHARED_ATTRIBUTES, "fips_code", "lat", "long")
CMS_ATTRIBUTES = (
    *SHARED_ATTRIBUTES,
    "county",
    "hospital_type",
    "hospital_owner",
    "ems_provided",
)

# Fields read from a weekly HHS capacity file. Field names match the CSV headers.
HHS_FIELDS = (
    PK,
    WEEK,
    "state",
    "hospital_name",
    "address",
    "city",
    "zip",
    "fips_code",
    POINT,
    *MEASURES,
)
HHS_HEADERS = {field: field for field in HHS_FIELDS}

# Fields read from a CMS ratings file, mapped to their CSV headers.
CMS_HEADERS = {
    "facility_id": "Facility ID",
    "facility_name": "Facility Name",
    "address": "Address",
    "city": "City",
    "state": "State",
    "zip_code": "ZIP Code",
    "county_name": "County Name",
    "hospital_type": "Hospital Type",
    "hospital_ownership": "Hospital Ownership",
    "emergency_services": "Emergency Services",
    "hospital_overall_rating": "Hospital overall rating",
}

# CMS field names mapped to warehouse column names, where they differ.
CMS_COLUMN_NAMES = {
    "facility_id": PK,
    "facility_name": "hospital_name",
    "zip_code": "zip",
    "county_name": "county",
    "hospital_ownership": "hospital_owner",
    "emergency_services": "ems_provided",
    "hospital_overall_rating": RATING,
}

FEED_HEADERS = {HHS: HHS_HEADERS, CMS: CMS_HEADERS}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: columns with their SQL types, primary key and date partition column."""

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...]
    date_column: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for ``DataFrameReader.schema``."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def values(self) -> tuple[str, ...]:
        """The non-key column names."""
        return tuple(name for name in self.columns if name not in self.keys)


HOSPITALS = Table(
    "hospitals",
    {
        PK: "string",
        "hospital_name": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "zip": "int",
        "county": "string",
        "fips_code": "string",
        "lat": DECIMAL,
        "long": DECIMAL,
        "hospital_type": "string",
        "hospital_owner": "string",
        "ems_provided": "boolean",
    },
    keys=(PK,),
)
BEDS = Table(
    "hospital_beds",
    {PK: "string", WEEK: "date", **dict.fromkeys(MEASURES, DECIMAL)},
    keys=(PK, WEEK),
    date_column=WEEK,
)
QUALITY = Table(
    "hospital_quality",
    {PK: "string", RECORD_DATE: "date", RATING: "int"},
    keys=(PK, RECORD_DATE),
    date_column=RECORD_DATE,
)

# In load order: hospitals are written before the fact tables that reference them.
WAREHOUSE_TABLES = (HOSPITALS, BEDS, QUALITY)

# Files load by ascending file_id, and rows within a file by ascending row_id.
_POSITION_COLUMNS = {"row_id": "bigint", "file_id": "bigint"}
ARRIVAL_ORDER = ("file_id", "row_id")

HHS_FEED = Table(
    "hhs_feed",
    {**_POSITION_COLUMNS, **dict.fromkeys(HHS_HEADERS, "string")},
    keys=("row_id",),
)
CMS_FEED = Table(
    "cms_feed",
    {**_POSITION_COLUMNS, **dict.fromkeys(CMS_HEADERS, "string")},
    keys=("row_id",),
)
FEED_LINES = Table(
    "feed_lines", {**_POSITION_COLUMNS, "csv_text": "string"}, keys=("row_id",)
)
FEED_FILES = Table(
    "feed_files",
    {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        RECORD_DATE: "string",
        "csv_header": "string",
    },
    keys=("file_id",),
)

# Self-reported, manually entered facility details. They have no source file and are not read by any load.
FACILITY_FORMS = Table(
    "facility_forms",
    {
        "row_id": "bigint",
        **{
            name: HOSPITALS.columns[name]
            for name in (PK, *SHARED_ATTRIBUTES, "lat", "long")
        },
    },
    keys=("row_id",),
)
