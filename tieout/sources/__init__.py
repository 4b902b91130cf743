"""Readers and writers: feeds, the bank's CSV files, stored tables and databases."""
