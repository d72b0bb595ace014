"""Optimisation of station locations, post locations and precinct borders from incident data."""
