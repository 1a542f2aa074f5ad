"""Data sources and sinks: tables, the JSON Lines log, databases and HTTP."""
