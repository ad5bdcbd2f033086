"""Point sets that stress partitioned search, and resource limits that force every large-scale code path."""

import numpy as np

from shopstrata.operators.spatial.blocks import Budget

TINY_BUDGET = Budget(block_points=64, task_probes=128, grid_cells=4, graph_rows=12)


def blobs() -> np.ndarray:
    """Generate clusters of varying size and density, one of them distant, plus sparse noise and an extreme outlier."""
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(rng.uniform(-6, 6, 3), std, (size, 3))
        for size, std in ((250, 1), (90, 0.2), (60, 0.5), (40, 0.1))
    ]
    return rng.permutation(
        np.vstack(
            [
                *clusters,
                rng.uniform(-10, 10, (60, 3)),
                rng.normal(500, 1, (30, 3)),
                [[1e9, 0, 0]],
            ]
        )
    )


def lattice() -> np.ndarray:
    """Generate points on an integer grid, so that nearly all distances tie, with many duplicates."""
    rng = np.random.default_rng(2)
    return rng.integers(0, 5, (420, 2)) + 7.0 * rng.integers(0, 3, (420, 2))


def hot_point() -> np.ndarray:
    """Generate skewed data: a third of the points are duplicates (mixing 0.0 and -0.0), plus some near-duplicates."""
    rng = np.random.default_rng(3)
    duplicates = np.tile([[0.0, 1.0], [-0.0, 1.0]], (80, 1))
    near_duplicates = duplicates[:20] + rng.normal(0, 1e-12, (20, 2))
    return rng.permutation(
        np.vstack(
            [
                duplicates,
                near_duplicates,
                rng.normal(0, 1, (200, 2)),
                rng.normal(6, 0.3, (100, 2)),
            ]
        )
    )


def many_dimensions() -> np.ndarray:
    rng = np.random.default_rng(4)
    scales = rng.lognormal(0, 0.3, (400, 1))
    centroids = rng.normal(0, 2, (4, 29))
    return scales * (
        centroids[rng.integers(4, size=400)] + rng.normal(0, 0.4, (400, 29))
    )


def islands() -> np.ndarray:
    """Generate four equal-sized clusters on a line. TINY_BUDGET splits exactly at the gaps, so no block spans one."""
    return np.random.default_rng(5).normal(size=(240, 2)) + np.repeat(
        [[0, 0], [90, 0], [200, 0], [400, 0]], 60, axis=0
    )


def diffuse_points(num_points: int, rank: int) -> np.ndarray:
    """Sample uniformly from a ``rank``-dimensional cube, randomly rotated in the 29-dimensional feature space."""
    rng = np.random.default_rng(rank)
    return (
        rng.uniform(size=(num_points, rank))
        @ np.linalg.qr(rng.normal(size=(29, rank)))[0].T
    )


def clustered_points(num_points: int) -> np.ndarray:
    """Generate clusters of 1,000 points each in 29 dimensions."""
    rng = np.random.default_rng(6)
    return rng.normal(0, 2, (num_points // 1000, 29)).repeat(1000, axis=0) + rng.normal(
        0, 0.4, (num_points, 29)
    )


POINT_SETS = [blobs, lattice, hot_point, many_dimensions]


def make_ids(points: np.ndarray) -> list[int]:
    """Return ascending, non-contiguous IDs, including negative values and values outside the 32-bit range."""
    return [(index - 5) * 3_000_000_011 for index in range(len(points))]


def make_query_points(points: np.ndarray) -> np.ndarray:
    """Build queries from training points, midpoints between them, many duplicates of one point, and an outlier."""
    return np.vstack(
        [
            points[:60],
            (points[:80] + points[80:160]) / 2,
            np.tile(points[0] + 0.5, (150, 1)),
            points[:1] + 1e4,
        ]
    )
