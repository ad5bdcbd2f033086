"""Per-shop clustering work does not grow with block size and is not repeated."""

import numpy as np

from shopstrata.operators.density.basins import find_basins
from shopstrata.operators.density.reachability import build_basin_spanning_tree
from shopstrata.operators.spatial.blocks import BlockedPoints, Budget
from shopstrata.operators.spatial.index import ShopIndex
from shopstrata.operators.spatial.tiles import Tile
from tests.test_worker_memory import make_merge_step


def scattered(spark, num_shops):
    return spark.range(0, num_shops, 1, 4).selectExpr(
        "id AS shop_id", "array(rand(10), rand(20), rand(30)) AS vector"
    )


def test_bounding_ball_count_is_independent_of_block_size_in_low_dimensions(spark):
    small_index, large_index = (
        ShopIndex.build(scattered(spark, num_shops), 2, Budget(grid_cells=2))
        for num_shops in (15_000, 30_000)
    )
    assert len(large_index.points.grid.extents.radii) == len(
        small_index.points.grid.extents.radii
    )
    assert large_index.points.grid.extents.sizes.sum() == 30_000


def test_merge_does_not_rescan_tiles_for_local_queries(monkeypatch):
    merge = make_merge_step(np.random.default_rng(0).normal(size=(4000, 5)), 51)
    screened_counts = []
    original_screen = Tile.screen
    monkeypatch.setattr(
        Tile,
        "screen",
        lambda tile, rows: screened_counts.append(len(rows))
        or original_screen(tile, rows),
    )
    [(_, neighbors)] = merge()
    assert neighbors.shape == (4000, 51) and sum(screened_counts) < 40


def test_block_load_is_estimated_from_sampled_probes(spark, monkeypatch):
    index = ShopIndex.build(
        scattered(spark, 9000), 6, Budget(task_probes=8192, grid_cells=2)
    )
    basins = find_basins(index, [5])[5]
    sample_stats = []
    original_meet = BlockedPoints.meet

    def meet_spy(points, probes, count, sample=None, ratio=1):
        sample_stats.append(
            ((probes if sample is None else sample).count(), ratio, probes.count())
        )
        return (
            original_meet(points, probes, count)
            if sample is None
            else original_meet(points, probes, count, sample, ratio)
        )

    monkeypatch.setattr(BlockedPoints, "meet", meet_spy)
    assert build_basin_spanning_tree(basins).trees == 1
    sample_count, ratio, probe_count = sample_stats[-1]
    assert (
        sample_count < probe_count / 3
        and 0.8 < sample_count * ratio / probe_count < 1.2
    )
