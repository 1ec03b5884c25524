"""Warehouse tables: schemas, storage layout and the commit protocol."""
