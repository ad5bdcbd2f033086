"""Small edge-case tables. All data, including the malformed CSV lines, is synthetic test data."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shopstrata.operators.autoencoder.network import Network
from shopstrata.operators.scaling import SCALER_SCHEMA
from shopstrata.schema import (
    FEATURES,
    Schema,
    features_schema,
    history_schema,
    sales_schema,
    updates_schema,
)
from shopstrata.sources.exports import LINES_SCHEMA
from shopstrata.sources.tensors import TENSORS_SCHEMA

HEADER = "shop_id,product_id,year,month,sales_qty"

# Each CSV line with its expected result: the parsed values, the rejection reason, or None if it is skipped.
EXPORT_LINES = [
    ("a,p,2021,1,2.5", ("a", "p", 2021, 1, 2.5)),
    ("a,p,2021,1,2.5\r", ("a", "p", 2021, 1, 2.5)),
    ('"a,b","say ""hi""","2021","02","1e2"', ("a,b", 'say "hi"', 2021, 2, 100.0)),
    (" a ,007, +2021 ,-3, -.5 ", (" a ", "007", 2021, -3, -0.5)),
    ('"""",\\,2147483647,0000000000013,5.', ('"', "\\", 2147483647, 13, 5.0)),
    ('NA,"N/A",null,NULL,NaN', (None, None, None, None, None)),
    (',"",,,', (None, None, None, None, None)),
    ("na, NA,2021,1,1E-2", ("na", " NA", 2021, 1, 0.01)),
    ("é ,é\rx,2021,1,0", ("é ", "é\rx", 2021, 1, 0.0)),
    ('x,"' + 'y"",' * 20_000 + '",2021,1,1', ("x", 'y",' * 20_000, 2021, 1, 1.0)),
    ("", None),
    ("   \r", None),
    ("\t", "shape"),
    ("\r\r", "shape"),
    ("a,p,2021,1", "shape"),
    ("a,p,2021,1,2,5", "shape"),
    ("a;p;2021;1;2.5", "shape"),
    ('a,"p,2021,1,2.5', "shape"),
    ('a"b,p,2021,1,2.5', "shape"),
    ('"a" ,p,2021,1,2.5', "shape"),
    (HEADER, "year"),
    ("a,p,2147483648,x,x", "year"),
    ("a,p,2021.0,1,1", "year"),
    ("a,p,٢٠,1,1", "year"),
    ("a,p,2021, ,1", "month"),
    ("a,p,2021,\t1,1", "month"),
    ("a,p,2021,1,1e999", "sales_qty"),
    ("a,p,2021,1,Infinity", "sales_qty"),
    ("a,p,2021,1,nan", "sales_qty"),
    ("a,p,2021,1,1d", "sales_qty"),
    ("a,p,2021,1,0x10", "sales_qty"),
    ("a,p,2021,1,1\r\r", "sales_qty"),
    ('a,p,2021,1,"2,5"', "sales_qty"),
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}
_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def write_rows(path: Path, rows: list, schema: Schema) -> str:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
        ),
        path,
    )
    return str(path)


def _random_choice(rng: np.random.Generator, options: list):
    return options[rng.integers(len(options))]


def _inject_invalid_values(rng: np.random.Generator, row: tuple) -> tuple:
    key = (None if rng.random() < 0.02 else value for value in row[:4])
    return (
        *key,
        _random_choice(rng, _NON_FINITE_VALUES) if rng.random() < 0.05 else row[4],
    )


def sales_rows() -> list[tuple]:
    """Generate sales with varying history lengths, invalid months, zero or negative yearly totals, and one hot key."""
    rng, rows = np.random.default_rng(1), []
    for shop in range(-3, 60):
        activity_rate = rng.random() ** 0.5
        for year in (year for year in (2018, 2021, 2022, 2023) if rng.random() < 0.7):
            volume = _random_choice(rng, [0, -1, 1, 1, 1, 7])
            for month in (
                month
                for month in [*range(1, 15), 0, -7]
                if rng.random() < activity_rate * 0.7
            ):
                for _ in range(rng.integers(1, 4)):
                    quantity = volume * int(rng.integers(-4, 40)) / 8
                    rows.append(
                        _inject_invalid_values(
                            rng,
                            (shop * 2**33, int(rng.integers(5)), year, month, quantity),
                        )
                    )
    return [
        *rows,
        *[(0, 1, 2022, 1, 0.125)] * (len(rows) // 2),
        (7, 1, 2020, 5, 3.0),
        (8, None, 2020, 5, -3.0),
    ]


def update_rows() -> list[tuple]:
    """Generate sales updates received around midnight, with many tied timestamps and some duplicate deliveries."""
    rng, rows = np.random.default_rng(2), []
    for update_id in rng.permutation(900).tolist():
        received_at = datetime(2025, 3, 1) + timedelta(
            microseconds=int(rng.integers(-4, 4))
        )
        shop_id = int(rng.integers(0, 66)) * 2**33
        product_id = int(rng.integers(2))
        key = (
            shop_id,
            product_id,
            _random_choice(rng, [2022, 2025]),
            int(rng.integers(1, 13)),
        )
        rows.append(
            (
                update_id,
                received_at,
                *_inject_invalid_values(rng, (*key, int(rng.integers(-4, 40)) / 4)),
            )
        )
    return [*rows, *rows[::7], (1000, datetime(2025, 2, 1), 0, 1, 2022, 1, math.nan)]


def feature_rows(shop_ids: range, seed: int) -> list[tuple]:
    """Generate features with many ties, a constant column, duplicate vectors and a few null or non-finite values."""
    rng = np.random.default_rng(seed)
    values = np.round(rng.lognormal(size=(len(shop_ids), len(FEATURES))), 1)
    values[:, 3], values[::9] = 7.0, values[0]
    return [
        (
            shop_id,
            *(
                (
                    _random_choice(rng, _NON_FINITE_VALUES)
                    if rng.random() < 0.004
                    else value
                )
                for value in row
            ),
        )
        for shop_id, row in zip(shop_ids, values.tolist(), strict=True)
    ]


def history_rows() -> list[tuple]:
    """Generate runs with missing shops, overlaps of 0 or 1 shops, all-noise or permuted labels, and duplicate rows."""
    rng, rows = np.random.default_rng(3), []
    runs = [
        (range(150), "m"),
        (range(150), "m"),
        (range(200, 230), "M"),
        (range(229, 240), "m "),
        (range(180), "m"),
        (range(180), "m"),
    ]
    for run_index, (shop_ids, version) in enumerate(runs):
        for shop_id in (
            shop_id for shop_id in shop_ids if shop_id == 229 or rng.random() < 0.9
        ):
            latent_label = (
                40
                if shop_id == 11
                else _random_choice(rng, [-1, 0, 0, 0, shop_id % 3, shop_id % 3])
            )
            raw_label = -1 if run_index < 3 else (shop_id + run_index) % 4
            strengths = [
                (
                    0.0
                    if label < 0
                    else _random_choice(rng, [1.0, 1.0, 0.3, 0.7, 1e-9, rng.random()])
                )
                for label in (latent_label, raw_label)
            ]
            rows.append(
                (
                    shop_id,
                    date(2020, 1 + run_index, 1),
                    version,
                    latent_label,
                    strengths[0],
                    raw_label,
                    strengths[1],
                )
            )
    return [*rows[::5], *reversed(rows)]


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all tables. With ``empty``, only the stored model has rows."""
    rng = np.random.default_rng(4)
    lines = [HEADER, *(text for text, _ in EXPORT_LINES)]
    order_lines = [
        (
            int(rng.integers(40)),
            _random_choice(rng, [None, 1, 2, 3]),
            _random_choice(rng, [*_NON_FINITE_VALUES, 1.0, 2.5, 9.0, 9.0]),
            shipped_at,
        )
        for month in range(1, 13)
        for shipped_at in [
            None,
            datetime(1999, month, 1),
            datetime(2000, month, 1) - timedelta(seconds=1),
        ]
        * 9
    ]
    tables = {
        "shop_sales": (sales_rows(), sales_schema()),
        "sales_updates": (update_rows(), updates_schema()),
        "sales_export_lines": (
            [(file_id, *line) for file_id in (1, 2) for line in enumerate(lines, 1)],
            LINES_SCHEMA,
        ),
        "shop_features": (feature_rows(range(160), 5), features_schema()),
        "scoring_features": (
            [(11, *[None] * len(FEATURES)), *feature_rows(range(30, 220), 6)],
            features_schema(),
        ),
        "segment_history": (history_rows(), history_schema()),
        "orders": (
            [(order_key, order_key % 7 or None) for order_key in range(35)],
            {"o_orderkey": "bigint", "o_custkey": "bigint"},
        ),
        "lineitem": (
            order_lines,
            {
                "l_orderkey": "bigint",
                "l_partkey": "bigint",
                "l_quantity": "double",
                "l_shipdate": "timestamp_ntz",
            },
        ),
    }
    for name, (rows, schema) in tables.items():
        write_rows(output_dir / f"{name}.parquet", [] if empty else rows, schema)

    scaler_rows = [
        (name, position, rng.random(), 0.5 + rng.random())
        for position, name in enumerate(FEATURES, 1)
    ]
    write_rows(output_dir / "stored_scaler.parquet", scaler_rows[::-1], SCALER_SCHEMA)
    tensors = Network.fresh(len(FEATURES), 5, seed=0).tensors
    tensor_rows = [
        (name, tensor.shape, tensor.ravel() + rng.random(tensor.size) / 10)
        for name, tensor in tensors.items()
    ]
    write_rows(output_dir / "stored_network.parquet", tensor_rows, TENSORS_SCHEMA)
    return str(output_dir)
