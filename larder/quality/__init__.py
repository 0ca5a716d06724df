"""Data quality: acceptance checks, rules, record reconciliation, profiling and audits."""
