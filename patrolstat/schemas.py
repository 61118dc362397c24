"""Column lists of the delivered files and of the job outputs.

Every delivered field is text. Names follow the published column
documentation; ``area_group`` stands for the census "group" level.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Street-level crime files, in file order (12 fields).
STREET_COLUMNS = [
    "crime_id", "month", "reported_by", "falls_within", "longitude",
    "latitude", "location", "lsoa_code", "lsoa_name", "crime_type",
    "outcome", "context",
]

# Stop-and-search files, in file order (15 fields). Latitude comes before
# longitude here, unlike the street files.
STOP_SEARCH_COLUMNS = [
    "search_type", "search_date", "part_of_operation", "operation",
    "latitude", "longitude", "gender", "age_range", "self_ethnicity",
    "officer_ethnicity", "legislation", "obj_of_search", "outcome",
    "outcome_linked", "clothing_removal",
]

# Output-area classification file (11 fields).
AREA_CLASS_COLUMNS = [
    "oa_code", "la_code", "la_name", "region_code", "region_name",
    "super_group_code", "super_group", "group_code", "area_group",
    "sub_group_code", "sub_group",
]

# Postcode to OA, LSOA, MSOA and local authority lookup (11 quoted fields).
POSTCODE_COLUMNS = [
    "pcd7", "pcd8", "oa_code", "lsoa_code", "lsoa_name", "msoa_code",
    "msoa_name", "lad_code", "lad_name", "lad_name_welsh", "postcode_split",
]

# Outcome event files (10 fields).
OUTCOME_COLUMNS = [
    "crime_id", "month", "reported_by", "falls_within", "longitude",
    "latitude", "location", "lsoa_code", "lsoa_name", "outcome_type",
]

CLASS_LEVELS = ["super_group", "area_group", "sub_group"]
AREA_KEYS = ["lsoa_code", "lsoa_name", *CLASS_LEVELS]

AREA_PROFILE_COLUMNS = [
    "lsoa_code", "lsoa_name", "region_code", "region_name", *CLASS_LEVELS,
]
STREET_ENRICHED_COLUMNS = [*AREA_KEYS, "crime_type", "outcome"]
STREET_ENRICHED_GEO_COLUMNS = [
    *AREA_KEYS, "month", "longitude", "latitude", "crime_type", "outcome",
]
ML_DATASET_COLUMNS = [
    *AREA_KEYS, "crime_type", "outcome", "month", "longitude", "latitude",
    "location",
]
STOP_SEARCH_EXTRACT_COLUMNS = [
    "search_type", "search_date", "longitude", "latitude", "gender",
    "age_range", "officer_ethnicity", "outcome", "clothing_removal",
]


def text_schema(columns: list[str]) -> StructType:
    """An all-text schema with the given column names."""
    return StructType([StructField(name, StringType(), True) for name in columns])
