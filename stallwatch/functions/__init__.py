"""Column expressions for exact arithmetic, delivery timing, performance metrics and risk tiers."""
