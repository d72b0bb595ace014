"""Hotspot and repeat-incident analysis by exact location, map cell and proximity."""
