"""Reusable distributed building blocks that Spark has no single operator for."""
