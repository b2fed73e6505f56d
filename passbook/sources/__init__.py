"""Reading landed statement data and writing result tables."""

from passbook.sources.tables import StatementTables, load_tables, save_table, scratch_folder

__all__ = ["StatementTables", "load_tables", "save_table", "scratch_folder"]
