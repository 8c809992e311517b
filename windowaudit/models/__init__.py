"""Statistics and models learned from an arrival log."""
