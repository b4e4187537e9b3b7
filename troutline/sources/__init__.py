"""Readers, writers and the job workspace."""
