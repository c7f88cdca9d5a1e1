"""Readers and writers: the session export, catalogue documents and stored tables."""
