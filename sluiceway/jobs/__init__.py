"""Batch jobs that take paths and write results. All are safe to rerun after an interruption."""
