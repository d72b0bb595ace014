"""Unsupervised pattern mining: method combinations, district clusters and incident series."""
