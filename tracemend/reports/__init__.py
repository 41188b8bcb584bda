"""Reports on archived data, implemented as DataFrame transformations."""
