"""Readers of the project tables and CSV form exports, and the report writers."""
