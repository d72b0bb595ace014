"""Predictive models that are fitted on a training split and can be evaluated on held-out data."""
