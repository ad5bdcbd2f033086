"""Tests that compare reports on a small set of shops with hand-computed results."""

import math
from datetime import date

import pytest

from shopstrata.queries import features, reports, sales
from shopstrata.schema import FEATURES, features_schema, history_schema, sales_schema
from tests.comparing import computed_ahead, sorted_rows
from tests.odd_tables import write_rows

JAN, FEB, MAR = (date(2021, month, 1) for month in (1, 2, 3))

# Fields: shop ID, run date, model, latent cluster label and membership strength.
# The baseline labels every shop as noise, and the last row is an intentional duplicate.
RUNS = [
    *((1, JAN, "a", 0, 1.0), (2, JAN, "a", 0, 0.5), (3, JAN, "a", 1, 0.5)),
    *((1, FEB, "a", 0, 1.0), (2, FEB, "a", -1, 0.0)),
    *(
        (1, MAR, "b", 0, 1.0),
        (2, MAR, "b", 0, 0.25),
        (3, MAR, "b", 1, 0.3),
        (3, MAR, "b", 1, 0.3),
    ),
]
SALES = [
    *(
        (1, 7, 2021, 1, 2.0),
        (1, 7, 2021, 1, 2.0),
        (1, 8, 2021, 1, -1.0),
        (2, 8, 2021, 1, 6.0),
    ),
    *(
        (3, 9, 2021, 1, math.nan),
        (3, None, 2021, 1, 0.0),
        (None, 7, 2021, 1, 5.0),
        (1, 7, None, 13, 1.0),
    ),
    *((4, 7, 2021, month, 3.0) for month in range(1, 13)),
    *((5, 7, year, 2, 1.0) for year in range(2009, 2021)),
    *((6, 7, 2020, month, 1.0) for month in range(3, 9)),
]


def feature_rows(*feature_pairs: tuple) -> list[tuple]:
    return [
        (shop_id, *values, *[0.0] * 27)
        for shop_id, values in enumerate(feature_pairs, 1)
    ]


# Filter predicate and expected rows for each report.
EXPECTED = {
    reports.segment_migration: (
        "cluster_type = 'latent_cluster' AND run_date = '2021-02-01'",
        [
            (FEB, JAN, "latent_cluster", "CLUSTER 0", "CLUSTER 0", 1, 0.5),
            (FEB, JAN, "latent_cluster", "CLUSTER 0", "NOISE (-1)", 1, 0.5),
            (FEB, JAN, "latent_cluster", "CLUSTER 1", "ABSENT", 1, 1.0),
        ],
    ),
    reports.segment_membership_spells: (
        "true",
        [
            *((1, 1, "a", 0, JAN, MAR, 2), (1, 2, "b", 0, MAR, None, 1)),
            *(
                (2, 1, "a", 0, JAN, FEB, 1),
                (2, 2, "a", -1, FEB, MAR, 1),
                (2, 3, "b", 0, MAR, None, 1),
            ),
            *((3, 1, "a", 1, JAN, FEB, 1), (3, 2, "b", 1, MAR, None, 1)),
        ],
    ),
    reports.segment_signatures: (
        "feature_rank <= 3",
        [
            *(
                (0, 1, FEATURES[1], 15, 10, 0.5),
                (0, 2, FEATURES[0], 2, 3, -0.25),
                (0, 3, FEATURES[2], 0, 0, 0),
            ),
            *(
                (1, 1, FEATURES[0], 9, 3, 1.5),
                (1, 2, FEATURES[1], 0, 10, -1),
                (1, 3, FEATURES[2], 0, 0, 0),
            ),
        ],
    ),
    reports.segment_sales_trend: (
        "year = 2021 AND month = 1",
        [
            ("CLUSTER 0", 2021, 1, 2, 9, 1.5, 0.75),
            ("CLUSTER 1", 2021, 1, 1, 0, 1, 0),
            ("UNSCORED", 2021, 1, 1, 3, 1, 0.25),
        ],
    ),
    reports.segment_top_products: (
        "true",
        [(0, 1, 7, 5, 1, 0.5), (0, 2, 8, 5, 2, 1), (1, 1, 9, 0, 1, 1)],
    ),
    reports.segment_product_gaps: ("true", [(2, 0, 1, 7, 0.5)]),
    reports.strength_distribution: (
        "shops > 0 OR bin = 5",
        [
            *(
                ("latent_cluster", 0, 2, 1, 0.5),
                ("latent_cluster", 0, 5, 0, 0.5),
                ("latent_cluster", 0, 9, 1, 1),
            ),
            *(("latent_cluster", 1, 3, 1, 1), ("latent_cluster", 1, 5, 0, 1)),
        ],
    ),
    features.feature_drift: (
        f"feature IN {FEATURES[:3]}",
        [
            (FEATURES[0], 2, 3, 2, 3, 1, 1 - 2 / 3),
            (FEATURES[1], 1, 3, 40, 10, -30, 1),
            (FEATURES[2], 2, 3, 0, 0, 0, 0),
        ],
    ),
    sales.eligibility_funnel: ("true", [(38, 2, 6, 1, 1, 1, 3, 12)]),
    sales.sales_quality_report: (
        "month IN (1, 13)",
        [
            (None, 13, False, 1, 1, 0, 0, 0, 0, 0, 0),
            (2021, 1, True, 8, 4, 1, 1, 1, 1, 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    write_rows(
        data_dir / "segment_history.parquet",
        [(*row, -1, 0.0) for row in RUNS],
        history_schema(),
    )
    write_rows(data_dir / "shop_sales.parquet", SALES, sales_schema())
    write_rows(
        data_dir / "shop_features.parquet",
        feature_rows((1, 40), (3, math.inf)),
        features_schema(),
    )
    write_rows(
        data_dir / "scoring_features.parquet",
        feature_rows((1, 10), (3, 20), (9, 0)),
        features_schema(),
    )

    def run_query(query):
        return sorted_rows(query(spark, str(data_dir)).filter(EXPECTED[query][0]))

    with computed_ahead(run_query, EXPECTED) as futures:
        yield futures


@pytest.mark.parametrize("query", EXPECTED, ids=[query.__name__ for query in EXPECTED])
def test_report_matches_expected_rows(results, query):
    assert results[query].result() == EXPECTED[query][1]
