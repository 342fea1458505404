"""Folders, documents, tags and access permissions."""
