"""Batch jobs. Each reads its input, writes tables and reports to an output directory, and returns what it wrote.

An input is either a path (to a stored table, or to external CSV or Parquet data) or a DataFrame. ``chain`` runs the
main jobs in sequence.
"""
