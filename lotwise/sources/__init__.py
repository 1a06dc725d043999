"""Readers and writers for input tables, landed files, warehouse tables and published assets."""
