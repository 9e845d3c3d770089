"""Schemas of the input tables."""

# The 25 columns of a portal export, in file order, with their types.
EXPORT_SCHEMA = {
    "id": "STRING",
    "ad_type": "STRING",
    "start_date": "STRING",
    "end_date": "STRING",
    "created_on": "STRING",
    "lat": "DOUBLE",
    "lon": "DOUBLE",
    "l1": "STRING",
    "l2": "STRING",
    "l3": "STRING",
    "l4": "STRING",
    "l5": "STRING",
    "l6": "STRING",
    "rooms": "DOUBLE",
    "bedrooms": "DOUBLE",
    "bathrooms": "DOUBLE",
    "surface_total": "DOUBLE",
    "surface_covered": "DOUBLE",
    "price": "DOUBLE",
    "currency": "STRING",
    "price_period": "STRING",
    "title": "STRING",
    "description": "STRING",
    "property_type": "STRING",
    "operation_type": "STRING",
}

# Free text may contain phone numbers, so it is excluded from all analysis outputs.
FREE_TEXT_COLUMNS = ("title", "description")

# The 12 columns of the second source.
SUPPORT_SCHEMA = {
    "zone": "STRING",
    "lat": "DOUBLE",
    "lon": "DOUBLE",
    "property_type": "STRING",
    "price": "DOUBLE",
    "bedrooms": "INT",
    "bathrooms": "INT",
    "area": "DOUBLE",
    "admin_fee": "DOUBLE",
    "age_years": "INT",
    "garages": "INT",
    "stratum": "INT",
}

# Required columns for each input table. Extra columns are allowed.
TABLE_SCHEMAS = {
    "listings": {"row_no": "BIGINT", **EXPORT_SCHEMA},
    "support_listings": {
        name: SUPPORT_SCHEMA[name] for name in ("area", "price", "stratum")
    },
    "export_records": {
        "record_no": "BIGINT",
        "file_name": "STRING",
        "record": "STRING",
    },
    "listing_updates": {
        "update_id": "BIGINT",
        "changed_at": "TIMESTAMP",
        "export_date": "DATE",
        **EXPORT_SCHEMA,
    },
    "price_requests": {
        "request_id": "BIGINT",
        "requested_at": "TIMESTAMP",
        "l3": "STRING",
        "l4": "STRING",
        "property_type": "STRING",
        "area": "DOUBLE",
        "bedrooms": "DOUBLE",
        "bathrooms": "DOUBLE",
        "asking_price": "DOUBLE",
    },
    "column_roles": {"column_name": "STRING", "role": "STRING"},
}


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
