"""Readers and writers for typed tables, raw CSV exports, model tensors and tables that support upserts."""
