"""Input readers and output writers: schemas, files, tables and JSON snapshots."""
