"""Low-cost approximate aggregations with quantified error, based on sketches and sampling."""
