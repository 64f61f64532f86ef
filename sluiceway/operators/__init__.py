"""DataFrame-to-DataFrame operators. None of them reads from or writes to caller-owned storage."""
