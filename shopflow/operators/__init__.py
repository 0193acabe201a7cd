"""Table-in, table-out operators: cleaners, KPIs, features, drift, profiling, models."""
