"""Readers, the raw layer and the mart store."""
