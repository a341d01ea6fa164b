"""Batch jobs.

Every job takes a session and a `source` (see `fleetlens.sources.tables.read_table`) and returns a
DataFrame. Jobs that write results also take an `output` folder.
"""
