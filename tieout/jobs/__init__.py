"""Batch entry points. Each job reads its input, runs operators and commits its writes atomically."""
