"""Data quality checks for dropped samples, clock errors, duplicates and pin mismatches."""
