"""Nearest-neighbour joins over spatially partitioned points."""
