"""DataFrame operators: cleaning, star schema, analytics, profiling, validation."""
