"""Batch jobs for full table builds, incremental loads and corrections."""
