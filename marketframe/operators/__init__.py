"""DataFrame transformations. They take no paths; ``marketframe.jobs`` handles reading and writing."""
