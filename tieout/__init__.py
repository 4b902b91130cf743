"""Tieout reconciles a clearing bank's trade fills with an exchange's transactions on Apache Spark."""

from tieout.rules import Rules

__all__ = ["Rules"]
