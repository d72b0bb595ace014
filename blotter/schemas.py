"""Column names and Spark types of the input tables, in file order."""

from collections.abc import Mapping

Schema = Mapping[str, str]

INCIDENT_SCHEMA: Schema = {
    "report_no": "bigint",
    "date_rptd": "string",
    "date_occ": "string",
    "time_occ": "int",
    "area": "int",
    "area_name": "string",
    "district_no": "int",
    "severity": "int",
    "offence_cd": "int",
    "offence_desc": "string",
    "method_codes": "string",
    "vict_age": "int",
    "vict_sex": "string",
    "vict_descent": "string",
    "premis_cd": "int",
    "premis_desc": "string",
    "weapon_used_cd": "int",
    "weapon_desc": "string",
    "status_cd": "string",
    "status_desc": "string",
    "offence_cd_1": "int",
    "offence_cd_2": "int",
    "offence_cd_3": "int",
    "offence_cd_4": "int",
    "address": "string",
    "cross_street": "string",
    "lat": "double",
    "lon": "double",
}

REVISION_SCHEMA: Schema = {
    "revision_id": "bigint",
    "published_at": "timestamp_ltz",
    "change_kind": "string",
    **INCIDENT_SCHEMA,
}

LINE_SCHEMA: Schema = {"file_name": "string", "line_no": "bigint", "raw_line": "string"}

GEOCODE_SCHEMA: Schema = {"lat": "double", "lon": "double", "zipcode": "string"}

ZIP_INCOME_SCHEMA: Schema = {
    "zip_code": "int",
    "community": "string",
    "estimated_median_income": "string",
}

# x is the longitude and y the latitude.
STATION_SCHEMA: Schema = {
    "x": "double",
    "y": "double",
    "fid": "bigint",
    "division": "string",
    "address": "string",
    "prec": "int",
}

POINT_COLUMNS = ("lat", "lon")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
