"""Composite plans: the jobs that chain sources, operators and sinks."""
