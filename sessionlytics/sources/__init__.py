"""Readers and writers: export files with exact line numbers, CSV reports,
the JSON flow document, and run folders on shared storage."""
