"""Reading the named table set and checking declared schemas."""

from importlib import resources

from cohortlens.sources.layout import write_event_table
from cohortlens.sources.schemas import TABLE_COLUMNS, TABLE_NAMES, SchemaMismatch
from cohortlens.sources.tables import TableSet, load_table_set, table_sizes
from cohortlens.sources.workspace import work_dir

def reference_sql(name: str) -> str:
    """Text of a reference SQL file beside this package's code."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


__all__ = [
    "TABLE_COLUMNS",
    "TABLE_NAMES",
    "SchemaMismatch",
    "TableSet",
    "load_table_set",
    "table_sizes",
    "work_dir",
    "write_event_table",
]
