"""Runnable jobs: each reads the network's tables from one folder and returns its result.

Every job takes ``(spark, folder)`` plus keyword parameters with documented
defaults, so a scheduler can run it with no further wiring. Jobs that write
tables take an output folder; without one they only return the result.
"""
