"""DataFrame-to-DataFrame operators: normalization, joins, KPIs, profiling, checks."""
