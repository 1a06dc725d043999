"""Explicit schemas. Schema inference is never used, as it would drop leading zeros from account numbers."""

from __future__ import annotations

from collections.abc import Mapping

# The string fields of the published property roll, in source order. The raw roll adds ``shape``
# (a point in state plane feet) and the prepared roll replaces it with ``geog`` (the point in degrees).
PROPERTY_FIELDS = tuple("""
    objectid assessment_date basements beginning_point book_and_page building_code building_code_description
    category_code category_code_description census_tract central_air cross_reference date_exterior_condition
    depth exempt_building exempt_land exterior_condition fireplaces frontage fuel garage_spaces garage_type
    general_construction geographic_ward homestead_exemption house_extension house_number interior_condition
    location mailing_address_1 mailing_address_2 mailing_care_of mailing_city_state mailing_street mailing_zip
    market_value market_value_date number_of_bathrooms number_of_bedrooms number_of_rooms number_stories
    off_street_open other_building owner_1 owner_2 parcel_number parcel_shape quality_grade recording_date
    registry_number sale_date sale_price separate_utilities sewer site_type state_code street_code
    street_designation street_direction street_name suffix taxable_building taxable_land topography total_area
    total_livable_area type_heater unfinished unit utility view_type year_built year_built_estimate zip_code
    zoning pin building_code_new building_code_description_new
    """.split())
ROLL_COLUMNS = (*PROPERTY_FIELDS, "shape")

ASSESSMENT_FIELDS = ("market_value", "market_value_date", "assessment_date")

# Parcel attributes from the water utility's map, in source order.
PARCEL_ATTRIBUTES = {
    "objectid": "string",
    "parcelid": "string",
    "tencode": "string",
    "address": "string",
    "owner1": "string",
    "owner2": "string",
    "bldg_code": "string",
    "bldg_desc": "string",
    "brt_id": "string",
    "num_brt": "bigint",
    "num_accounts": "bigint",
    "gross_area": "double",
    "pin": "string",
    "parcel_id": "string",
    "shape__area": "double",
    "shape__length": "double",
}

CENSUS_MEASURES = ("median_hh_incomee", "pct_college_educated", "pct_labor_forcee")

# The expected columns of each dataset's incoming CSV files.
CSV_COLUMNS = {
    "properties": ROLL_COLUMNS,
    "assessments": ("parcel_number", *ASSESSMENT_FIELDS),
}


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _string_ddl(*names: str) -> str:
    return _to_ddl(dict.fromkeys(names, "string"))


PREPARED_PROPERTIES = _string_ddl(*PROPERTY_FIELDS, "geog")
PREPARED_ASSESSMENTS = _string_ddl(*CSV_COLUMNS["assessments"])
PREPARED_PARCELS = f"{_to_ddl(PARCEL_ATTRIBUTES)}, geog string"

# Timestamps have no time zone and are interpreted as UTC.
INPUT_TABLES = {
    "property_roll": _string_ddl(*ROLL_COLUMNS),
    "assessments": f"{_string_ddl('property_id', *ASSESSMENT_FIELDS)}, received_at timestamp_ntz",
    "parcels": PREPARED_PARCELS,
    "value_estimates": "property_id string, predicted_value double, predicted_at timestamp_ntz",
    "raw_files": "file_id bigint, dataset string, file_name string, landed_at timestamp_ntz, body string",
    "address_searches": (
        "search_id bigint, searched_at timestamp_ntz, app string, address_text string, zip_code string, "
        "response string"
    ),
    "map_requests": (
        "request_id bigint, requested_at timestamp_ntz, kind string, parcel_number string, lng double, lat double"
    ),
    "census_zip": f"zip_code bigint, {_to_ddl(dict.fromkeys(CENSUS_MEASURES, 'double'))}",
    "boundaries": "boundary_id bigint, kind string, attributes string, geojson string",
    "saved_filters": "filter_id bigint, address_text string, boundary_id bigint, min_value double, max_value double",
}
