"""Incident time series. Window functions run over aggregated counts, bounded by the date range."""
