"""DataFrame transformations. None of them modifies a warehouse table."""
