"""Table operators: category share, null-safe feed joins, latest-version merge,
per-group quantiles and other reusable DataFrame → DataFrame steps."""
