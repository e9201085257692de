"""Batch jobs. Each reads its input, applies operators, and writes tables, models and reports."""
