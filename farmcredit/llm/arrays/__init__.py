"""NumPy steps over one Arrow batch, which the operators run inside their tasks."""
