"""Ingest manually maintained spreadsheets: download, extract headers, clean cells and load into tables."""
