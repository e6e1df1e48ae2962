"""Generic DataFrame operators used by the weather jobs."""
