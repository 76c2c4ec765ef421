"""Input table schemas, as ordered column names and types. Schemas are never inferred from the data."""

from collections.abc import Mapping

_SALES_SCHEMA = {
    "id": "bigint",
    "date": "date",
    "store_nbr": "bigint",
    "family": "string",
    "sales": "double",
    "onpromotion": "int",
}

SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "daily_sales": _SALES_SCHEMA,
    "forecast_requests": {
        name: dtype for name, dtype in _SALES_SCHEMA.items() if name != "sales"
    },
    "stores": {
        "store_nbr": "bigint",
        "city": "string",
        "state": "string",
        "type": "string",
        "cluster": "int",
    },
    "oil_prices": {"date": "date", "dcoilwtico": "double"},
    "holiday_events": {
        "date": "date",
        "type": "string",
        "locale": "string",
        "locale_name": "string",
        "description": "string",
        "transferred": "boolean",
    },
    "store_traffic": {"date": "date", "store_nbr": "bigint", "transactions": "int"},
    "submission_template": {"id": "bigint", "sales": "double"},
    "submitted_forecasts": {
        "submission_path": "string",
        "id": "bigint",
        "sales": "double",
    },
    "run_log": {
        "timestamp": "timestamp",
        "run_name": "string",
        "model": "string",
        "cv_rmsle": "double",
        "lb_rmsle": "double",
        "submission_path": "string",
        "notes": "string",
    },
    "sales_updates": {
        "update_id": "bigint",
        "reported_at": "timestamp",
        **_SALES_SCHEMA,
    },
    "inbound_files": {
        "file_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp",
        "content": "string",
    },
}

# File names of the seven tables in a raw export.
EXPORT_FILES = {
    "daily_sales": "train.csv",
    "forecast_requests": "test.csv",
    "stores": "stores.csv",
    "oil_prices": "oil.csv",
    "holiday_events": "holidays_events.csv",
    "store_traffic": "transactions.csv",
    "submission_template": "sample_submission.csv",
}


def get_schema_ddl(table_name: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in SCHEMAS[table_name].items())
