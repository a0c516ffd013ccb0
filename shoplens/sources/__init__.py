"""Readers and writers: raw tables in, marts out."""
