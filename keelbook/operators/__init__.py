"""Table-agnostic DataFrame transformations designed to handle heavily skewed keys."""
