"""Predefined queries. Each takes a Spark session and a ``Dataset`` folder, and returns a DataFrame.

Queries never modify the folder. Those that run a batch or streaming job use a scratch store seeded from the
dataset's tables, and return the data written there.
"""
