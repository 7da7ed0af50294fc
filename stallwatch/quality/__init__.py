"""Raw table audits and data quality checks for each downstream layer. Failures are reported, never raised."""
