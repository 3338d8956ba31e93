"""Readers and writers: table scans, file scans, JDBC and the summary sink."""
