"""Read-only data quality checks: raw row validation, feed profiling and warehouse integrity."""
