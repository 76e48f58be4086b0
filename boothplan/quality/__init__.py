"""Data quality checks: declarative tests, table reconciliation, rounding analysis and name audits."""
