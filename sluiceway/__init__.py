"""Event triage and change data capture (CDC) jobs for Apache Spark."""

from sluiceway.session import build_session, configure

__all__ = ["build_session", "configure"]
