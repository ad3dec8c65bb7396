"""Analytical reports over arrivals, places and climate."""
