"""Idempotent batch load jobs. Rerunning an interrupted job produces the same tables."""
