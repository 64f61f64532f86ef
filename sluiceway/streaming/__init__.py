"""Structured Streaming jobs that share logic with the batch jobs and resume from checkpoints.

Each job takes a streaming DataFrame from any source, an output location and a checkpoint. With an
``interval`` such as ``"5 seconds"``, it runs until stopped. Without one, it processes the
available data and terminates, which suits scheduled runs.
"""
