"""Jobs that read the domain tables, run operators and publish their results."""
