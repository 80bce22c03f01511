"""Readers and writers: tables, bundles, SQL dumps, JDBC copies and versioned stores."""
