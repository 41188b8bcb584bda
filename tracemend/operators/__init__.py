"""The service's processing steps, implemented as DataFrame transformations."""
