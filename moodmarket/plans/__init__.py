"""Pipeline jobs that combine sources, operators and streams."""
