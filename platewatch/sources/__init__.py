"""Declared input schemas, readers, writers and schema discovery."""
