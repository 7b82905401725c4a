"""Readers and writers: landed tables, the ledger CSV, message topics and model bundles."""
