"""Readers for the storefront exports."""

from storefront.sources.tables import (
    TABLE_SCHEMAS,
    Clickstream,
    SchemaMismatch,
    check_schema,
    lower_case,
    read_table,
)

__all__ = ["TABLE_SCHEMAS", "Clickstream", "SchemaMismatch", "check_schema", "lower_case", "read_table"]
