"""Reading capture exports and catalog tables; writing and reading the stores."""

from authtrail.sources.capture import event_log_scan, read_bookmarks, read_databases, read_program_rules
from authtrail.sources.store import LedgerStore, VersionedTable, run_folder, storage_root

__all__ = [
    "LedgerStore",
    "VersionedTable",
    "event_log_scan",
    "read_bookmarks",
    "read_databases",
    "read_program_rules",
    "run_folder",
    "storage_root",
]
