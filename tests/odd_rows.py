"""Synthetic edge-case rows to add to the source tables in tests."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdshort.sources.tables import FLIGHT_FIELDS, SCHEMAS

FIRST_EDGE_CASE_ID = 9_000_000_000
NOON = datetime(2025, 3, 10, 12)

HOT_KEY_SERVICE = (700.0, 360.0, 60.0, "HW4", "XANO", "QALI", 3, 0)
EDGE_CASE_FLIGHTS = [
    (None, None, None, None, None, None, None, None),
    (None, None, None, None, None, None, None, 1),
    (math.nan, math.inf, -math.inf, "", "", "", 0, 0),
    (57.5, -0.5, 0.0, " HW4", "A_B", "C", 8, 1),
    (57.5, 2500.25, -5.0, "hw4", "A", "B_C", -3, 1),
    (0.0, 1440.0, 999.0, 'say "x", {y}', "Others", "\U0001f6eb", 12, 0),
    (9999.0, 720.0, 180.0, "a`b.c'${d}", "XUNA\u00c9", "XUNAE\u0301", 7, 2),
    (1.0, 1080.0, 300.0, "\uff21", "NA", "back\\slash", 1, -1),
]


def make_flight(values: tuple = HOT_KEY_SERVICE, **overrides) -> dict:
    """Build a flight record keyed by column name."""
    return dict(zip(FLIGHT_FIELDS, values)) | overrides


def report(report_id: int, **overrides) -> dict:
    """Build a flight report, defaulting to an initial report for flight 1 sent at noon."""
    metadata = {"report_id": report_id, "is_correction": False, "reported_at": NOON}
    return make_flight(row_id=1, departed_at=NOON, **metadata) | overrides


def _make_edge_case_rows(n_flights: int) -> dict[str, list[dict]]:
    edge_cases = [make_flight(values) for values in EDGE_CASE_FLIGHTS]
    hot_key_rows = [
        make_flight(is_delayed=int(i % 5 < 2)) for i in range(n_flights // 2)
    ]
    scores = [None, math.nan, math.inf, -0.0, 0.0, 0.25, 0.25, 3.5]
    return {
        "flights": [
            {"row_id": i, **row}
            for i, row in enumerate(edge_cases + hot_key_rows, FIRST_EDGE_CASE_ID)
        ],
        "scheduled_flights": [
            {"schedule_id": i, "departs_at": NOON, **row}
            for i, row in enumerate(edge_cases + hot_key_rows[:100], FIRST_EDGE_CASE_ID)
        ],
        "flight_reports": [
            report(i, **row) for i, row in enumerate(edge_cases, FIRST_EDGE_CASE_ID)
        ]
        * 40,
        "delay_forecasts": [
            {
                "forecast_id": i,
                "row_id": FIRST_EDGE_CASE_ID + 1,
                "model_name": ["velmora", "", None][i % 3],
                "prediction": [0, 1, 1, None, -1][i % 5],
                "score": scores[i % len(scores)],
            }
            for i in range(FIRST_EDGE_CASE_ID, FIRST_EDGE_CASE_ID + 400)
        ],
        "flight_csv_lines": [
            {
                "line_id": FIRST_EDGE_CASE_ID + i,
                "file_name": "odd 1%+.csv",
                "line_no": i,
                "line_text": line,
            }
            for i, line in enumerate(
                [None, ",,,,,,,", '1e3,+.5,"7",NA,"",x,9999999999,1', "#,"], 1
            )
        ],
        "projection_planes": [{"plane_id": FIRST_EDGE_CASE_ID, "u_flight": math.nan}],
        "orders": [
            {
                "o_orderkey": -i,
                "o_custkey": [-1, -2, -3, None][i % 4],
                "o_totalprice": [math.nan, -0.5, 1e20, None, 7.0][i % 5],
                "o_orderpriority": ['a, "b"', "NA", "two\nlines", " "][i % 4],
                "o_orderstatus": ["", '"', None, "\u00e9"][i % 4],
            }
            for i in range(1, 200)
        ],
        "lineitem": [
            {"l_orderkey": -order_key, "l_partkey": part_key}
            for order_key, part_key in [
                (1, -1),
                (1, -1),
                (2, -2),
                (3, 1),
                (4, None),
                (4, -9),
                (900, 1),
            ]
        ],
        "part": [{"p_partkey": -1}, {"p_partkey": -2, "p_brand": "a,{b}", "p_size": 0}],
    }


def copy_with_edge_cases(source_dir: str, target_dir: Path) -> str:
    """Copy the tables and add edge-case rows, skewing a third of the flights to one service."""
    table_names = [*SCHEMAS, "orders", "lineitem", "part"]
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in table_names
    }
    for name, rows in _make_edge_case_rows(len(tables["flights"])).items():
        edge_case_table = pa.Table.from_pylist(rows, tables[name].schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, tables[name]]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
