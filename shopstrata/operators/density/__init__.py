"""Exact hierarchical density clustering (HDBSCAN; Campello, Moulavi and Sander, 2013) as a pipeline of Spark jobs.

Each step greatly reduces the row count for the next without affecting the result:

1. ``basins`` computes core distances and contracts the points around each density peak.
2. ``reachability`` builds a minimum spanning tree over the basins, using ``forest``.
3. ``anchors`` prunes the vertices of that tree that never reach the minimum cluster size.
4. ``hierarchy`` builds the condensed tree from the rest and selects clusters from it, using ``bands``.
5. ``model`` labels the training shops and scores new ones.
"""
