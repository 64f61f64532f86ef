"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Queries that run a job do so in a new workspace and return the job's output.
"""
