"""Distances between incidents and police stations."""
