"""Estimates from sketches, sampling and resampling, each with a known margin of error."""
