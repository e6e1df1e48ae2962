"""Weather jobs built from the generic operators."""
