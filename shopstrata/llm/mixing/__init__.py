"""Weighted mixing of data sources in fixed-length token blocks."""
