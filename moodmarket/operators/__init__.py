"""DataFrame transformations used to build jobs. They do not read or write tables."""
