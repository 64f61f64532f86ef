"""Readers and writers.

Caller-supplied locations are append-only: the library never deletes or overwrites files there.
Rewrites create new table versions, and reruns skip output that is already written.
"""
