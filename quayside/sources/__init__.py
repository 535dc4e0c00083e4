"""Readers and writers for catalog tables, CSV, plain files, HTTP endpoints and JDBC databases."""
