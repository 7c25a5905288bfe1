"""Sources: declared table schemas, landed API responses, relational scans and lookups."""
