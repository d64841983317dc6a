"""Models trained on gage readings."""
