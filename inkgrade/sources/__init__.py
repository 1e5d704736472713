"""Readers and writers: table schemas, CSV uploads, list files and versioned outputs."""
