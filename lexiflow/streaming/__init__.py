"""Keyed song tables kept current from batches or streams of deliveries."""
