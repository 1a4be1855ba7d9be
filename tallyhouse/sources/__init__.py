"""Sources and sinks: landed inputs, layer tables, CSV exports."""

from tallyhouse.sources.landing import (
    landed_lines,
    read_landed_files,
    read_product_csv,
    read_products,
    read_sales_csv,
    read_sales_raw,
    read_text_csv,
    with_line_keys,
)
from tallyhouse.sources.tables import (
    committed_versions,
    export_csv,
    latest_version,
    read_table,
    read_table_if_exists,
    replace_table,
    write_partitioned,
)

__all__ = [
    "committed_versions",
    "export_csv",
    "latest_version",
    "landed_lines",
    "read_landed_files",
    "read_product_csv",
    "read_products",
    "read_sales_csv",
    "read_sales_raw",
    "read_text_csv",
    "with_line_keys",
    "read_table",
    "read_table_if_exists",
    "replace_table",
    "write_partitioned",
]
