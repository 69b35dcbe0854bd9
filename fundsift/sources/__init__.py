"""Data I/O: schemas, CSV and XML files, warehouse tables and scratch storage."""
