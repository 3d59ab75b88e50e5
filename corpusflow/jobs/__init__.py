"""Batch jobs that maintain persistent tables. Each can be safely interrupted and rerun."""
