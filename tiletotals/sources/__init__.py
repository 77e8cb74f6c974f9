"""Readers and writers for catalogs, payload files and state tables persisted between runs."""
