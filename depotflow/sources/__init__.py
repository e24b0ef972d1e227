"""Reading the domain tables and writing snapshots, upserts and appends."""
