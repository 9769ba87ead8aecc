"""Runnable jobs over the tables in a base folder, SQL forms and the report refresh."""
