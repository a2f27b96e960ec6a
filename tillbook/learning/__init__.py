"""Models of customer behaviour, product demand and statement execution time."""
