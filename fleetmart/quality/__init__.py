"""Data quality checks for the source feeds, the fact load and the stored star schema."""
