"""Analytics reports on song plays, listeners and activity over time."""
