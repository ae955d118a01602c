"""DataFrame transformations. They take no paths and leave I/O to the caller."""
