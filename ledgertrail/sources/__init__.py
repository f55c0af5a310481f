"""Data sources for transfers and sinks for results."""
