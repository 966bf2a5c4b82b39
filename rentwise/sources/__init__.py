"""Source tables: declared schemas, typed readers, snapshots and keyed collections."""

from rentwise.sources.tables import FOREIGN_KEYS, TABLES, Catalog, read_table

__all__ = ["FOREIGN_KEYS", "TABLES", "Catalog", "read_table"]
