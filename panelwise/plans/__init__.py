"""Whole study jobs built from the operators: ingest, analysis, charts, publishing."""
