"""Stored forests, Spark ML tree models and the farm score distribution."""
