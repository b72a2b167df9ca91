"""Readers and writers for input tables, JSON landing zones, warehouse tables and the catalog."""
