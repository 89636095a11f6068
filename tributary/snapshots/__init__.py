from tributary.snapshots.export import export_as_of, export_snapshot, latest_as_of, snapshot_id_for
from tributary.snapshots.restore import (
    RestoreMismatch, import_remap, import_schemas, import_snapshot, read_manifest, restore_replace,
)
from tributary.snapshots.retention import expire_flags, expire_snapshots, snapshot_sizes

__all__ = [
    "RestoreMismatch", "expire_flags", "expire_snapshots", "export_as_of", "export_snapshot", "import_remap",
    "import_schemas", "import_snapshot", "latest_as_of", "read_manifest", "restore_replace", "snapshot_id_for",
    "snapshot_sizes",
]
