"""Integrity checks, loads, id assignment, sale posting, mutations and record linkage."""
