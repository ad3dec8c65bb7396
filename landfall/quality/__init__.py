"""Data quality checks, audits, profiles and quarantine rules."""
