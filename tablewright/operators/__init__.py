"""Distributed operators that work on any DataFrame: changes, audits, loads, sketches."""
