"""Ingestion of aftercare SMS response files."""
