"""Geospatial analyses: ICU transfers and COVID hotspot regions."""
