"""Table-building jobs and the reports built from them."""
