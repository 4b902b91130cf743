"""Reusable DataFrame patterns that distribute work across the cluster when keys are skewed."""
