"""Reading raw exports and publishing built tables."""

from ordermart.sources.readers import read_source, read_sources, source_row_counts
from ordermart.sources.tables import TableStore, read_sorted, scratch_root, write_sorted

__all__ = [
    "read_source",
    "read_sources",
    "source_row_counts",
    "TableStore",
    "read_sorted",
    "scratch_root",
    "write_sorted",
]
