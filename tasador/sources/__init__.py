"""Readers and writers: landed tables, API pages, CSV snapshots and layer publishing."""
