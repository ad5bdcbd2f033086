"""Approximate nearest neighbours by inner product, using greedy search over a graph built with NN-descent."""
