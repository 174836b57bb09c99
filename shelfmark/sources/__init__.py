"""Reading the library tables and writing tables and snapshots."""

from shelfmark.sources.tables import Library, read_table, read_text_table
from shelfmark.sources.snapshots import SnapshotStore, replace_table

__all__ = ["Library", "SnapshotStore", "read_table", "read_text_table", "replace_table"]
