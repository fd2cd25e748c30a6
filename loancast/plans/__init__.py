"""Composite jobs: feature tables, the repayment model, profiling reports."""
