"""Native Spark column expressions for text, dates and geographic coordinates."""
