"""Table readers and writers with schema checks on entry."""

from ledgerlens.sources.tables import (
    SchemaMismatch,
    checked,
    last_number,
    latest_complete,
    new_scratch_dir,
    outdated_versions,
    publish,
    read_if_any,
    read_partitioned,
    read_payments,
    read_published,
    read_table,
    require_columns,
    shared_scratch_root,
    table_path,
    write_table,
)

__all__ = [
    "SchemaMismatch",
    "checked",
    "last_number",
    "latest_complete",
    "new_scratch_dir",
    "outdated_versions",
    "publish",
    "read_if_any",
    "read_partitioned",
    "read_payments",
    "read_published",
    "read_table",
    "require_columns",
    "shared_scratch_root",
    "table_path",
    "write_table",
]
