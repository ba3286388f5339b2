"""Relational building blocks that stay distributed under heavy key skew."""
