"""Business reports as DataFrame transformations, independent of source and output paths."""
