"""Definitions of the data lake tables and the cleaned views shared by the reports."""
