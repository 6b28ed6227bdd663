"""Spatial analysis of accidents: hotspots, nearest stations and spatiotemporal grouping."""
