"""Data quality: declarative checks, check suites and completeness audits."""
