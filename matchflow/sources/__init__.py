"""Declared schemas, readers of the landed inputs and the stored-table writer."""
