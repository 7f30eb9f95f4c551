"""DataFrame operators and fitted models. Column names and paths are supplied by the caller."""
