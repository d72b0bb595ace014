"""Incidents by ZIP code and household income."""
