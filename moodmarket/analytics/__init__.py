"""Reports and statistics over the silver and gold tables, implemented as DataFrame transformations."""
