"""Generic DataFrame operations, independent of the arrivals domain."""
