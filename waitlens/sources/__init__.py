"""Schemas, readers and writers of the tables the library consumes and publishes."""
