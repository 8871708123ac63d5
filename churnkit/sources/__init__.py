"""Readers with declared schemas, and writers for the jobs' outputs."""
