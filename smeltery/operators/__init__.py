"""Reusable, domain-agnostic DataFrame operators, parameterized by column name."""
