"""Models fitted with Spark. Per-car and per-customer state is stored in tables, so it scales with the data."""
