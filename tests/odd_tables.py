"""Edge-case test tables. All data, including the malformed text, is synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.queries.inputs import ROW_WIDTH, TABLES, table_path

NOT_FINITE = [None, math.nan, math.inf, -math.inf]
# Synthetic lines, each malformed in a different way.
BAD_CELL_LINES = [
    *(
        None,
        "",
        " \t ",
        "# note",
        "row col value",
        "1 2",
        "1,2,3",
        "-1 2 3",
        "+1 2 3",
        "1.0 2 3",
    ),
    *(
        "1 2 nan",
        "1 2 1e999",
        "1 2 1.5d",
        "1 2 2,75",
        "1 2 .",
        "1 2 0x10",
        "1 2 3\u2028",
    ),
    *("\uff13 1 1", "1\u00a02\u00a03", "1 2 \u22123", "1234567890123456789 0 1"),
]
UNUSUAL_CELL_LINES = [
    "  002   1  .5 ",
    "1\t2\t3.\r",
    "0\r1\r-1.5e+00",
    "2 0 +4 a note",
    "1 1 -0.0",
]
VECTOR_LINES = [
    *(
        "[ 0.5]",
        "array([ -2.5e-01])",
        "7 3",
        "(9, 1.25)",
        " 4",
        "x 2 trailing",
        "[ 1.])])",
    ),
    *(None, "", "[0.5]", "[  0.5]", "[ nan]", "1\t2", "[ 0.5]\r", "[ 1e999]", "[ 0.5]"),
]
FILE_NAMES = [
    "b.txt",
    "B.txt",
    "a b.txt",
    "_a.txt",
    "é.txt",
    "\U0001f600",
    "\uffee",
    "",
]


def write_data_folder(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLES.items():
        schema = StructType.fromDDL(ddl)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, shuffled so that tests cannot rely on input order."""
    rng = random.Random(seed)
    graph_files, graph_lines = _generate_listed_graphs(rng)
    tables = {
        "matrix_cells": _with_duplicates(rng, _generate_writes(rng)),
        "cell_docs": _with_duplicates(rng, _generate_requests(rng)),
        "vector_entries": list(
            enumerate(NOT_FINITE + [_random_quarter(rng) for _ in range(36)], -1)
        ),
        "dense_rows": _generate_dense_rows(rng),
        "matrix_tiles": _with_duplicates(rng, _generate_tiles(rng)),
        "dense_lines": _add_line_numbers(_generate_dense_lines(rng)),
        "operand_lines": [
            *(
                ("b", *line)
                for line in _add_line_numbers(
                    _generate_grid_lines(rng, 57, 3) + BAD_CELL_LINES
                )
            ),
            *(("x", *line) for line in _add_line_numbers(VECTOR_LINES * 3)),
            ("X", 0, "[ 9]"),
        ],
        "vector_lines": [
            (name, *line)
            for name in FILE_NAMES
            for line in _add_line_numbers(rng.sample(VECTOR_LINES, 9))
        ],
        "graph_files": graph_files,
        "graph_lines": graph_lines,
        "graph_edges": _with_duplicates(rng, _generate_edge_observations(rng)),
        "vertex_labels": [
            (vertex, rng.choice(["red", "Red", "unknown", "", None]))
            for vertex in range(-1, 90, 2)
        ],
        "lineitem": _with_duplicates(rng, _generate_line_items(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_quarter(rng: random.Random) -> float:
    return rng.randint(-12, 12) / 4


def _random_timestamp(rng: random.Random) -> datetime | None:
    timestamp = datetime(2024, 3, 14, tzinfo=UTC) + timedelta(
        hours=6 * rng.randrange(64)
    )
    return (
        None
        if rng.random() < 0.05
        else timestamp - timedelta(microseconds=rng.randrange(2))
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 5) + rows[:1] * 20


def _add_line_numbers(lines: Sequence[str | None]) -> list[tuple]:
    return [(3 * index - 4, line) for index, line in enumerate(lines)]


def _generate_writes(rng: random.Random) -> list[tuple]:
    cells = []
    for name, count in (
        ("a", 150),
        ("b", 110),
        ("A", 6),
        ("", 3),
        ("x/y=ü %2F+", 4),
        ("007", 2),
    ):
        for _ in range(count):
            column = 0 if rng.random() < 0.33 else rng.randrange(24)
            row = 0 if rng.random() < 0.2 else rng.randrange(42)
            cells.append((name, row, column, _random_quarter(rng)))
    for i in range(30):
        cells += [("s", i, i, rng.choice([-14.0, 13.0]))]
        cells += [("s", i, rng.randrange(34), _random_quarter(rng))]
        cells += [("s", i, i + 1, _random_quarter(rng)), cells[-2]]
    cells += [("s", 31, 31, 0.0), ("s", 31, 2, 1.0), ("s", 33, 4, -2.0)]
    cells += [("zeros", 1, 2, 0.0), ("zeros", 1, 2, -0.0)]
    cells += [
        ("large", 0, n, v) for n, v in enumerate([2.0**63, -(2.0**63), 1e30, -2.75])
    ]
    cells += [
        ("r", i, j, (i % 3 + 1) * (j % 4) - 1.0) for i in range(12) for j in range(9)
    ]
    cells += [("r", 100, 0, 2.0), ("r", 3, 207, 1.0)]
    cells += [("a", 1, 1, v) for v in NOT_FINITE] + [("broken", 0, 0, None)]
    cells += [("b", i, j, 1.0) for i, j in ((None, 1), (1, None), (-1, 1), (1, -1))]
    return [
        (index - 5, *cell, _random_timestamp(rng)) for index, cell in enumerate(cells)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    def make_request(name, row, col, val, doc_id=None):
        return name, doc_id or f"{row}-{col}", {"row": row, "col": col, "val": val}

    requests = [
        make_request(
            name,
            rng.randint(1, 7),
            rng.choice([1, rng.randint(1, 7)]),
            rng.randint(-2, 2),
        )
        for name in ["a", "b"] * 45 + ["A", "", "a ", "ä/1"] * 2
    ]
    requests += [make_request("a", 9, 9, value) for value in NOT_FINITE]
    requests += [
        make_request("b", 0, 1, 1.0),
        make_request("b", None, 1, 1.0),
        make_request("b", 1, -1, 1.0),
    ]
    requests += [
        make_request("a", 1, 2, 5.0, doc_id)
        for doc_id in ("2-1", " 1-2", "01-2", "1\u20132")
    ]
    requests += [("a", None, {"row": 1, "col": 1, "val": 1.0}), ("a", "1-1", None)]
    requests += [
        make_request("b", 4 * 10**9, 3, 1.0),
        make_request("c", 9 * 10**9, 1, 1.0),
    ]
    return [(index * 2 - 9, *fields) for index, fields in enumerate(requests)]


def _generate_dense_rows(rng: random.Random) -> list[tuple]:
    valid = [[_random_quarter(rng) + c for c in range(ROW_WIDTH)] for _ in range(60)]
    invalid = [
        None,
        [],
        [1.0] * 23,
        [1.0] * 25,
        *([1.0] * 23 + [value] for value in NOT_FINITE),
    ]
    arrays = invalid + valid + valid[:3]
    responses = [_random_quarter(rng) for _ in arrays[4:]] + NOT_FINITE
    return [
        (i - 1, vals, response, rng.choice([0, 0, 1, 1, 2, None]))
        for i, (vals, response) in enumerate(zip(arrays, responses))
    ]


def _generate_tiles(rng: random.Random) -> list[tuple]:
    tiles = []
    for bi, bj in rng.sample([(bi, bj) for bi in range(4) for bj in range(4)], 11):
        n_rows, n_cols = rng.choice([1, 7, 20]), rng.choice([2, 13, 20])
        tiles.append(
            (
                bi,
                bj,
                n_rows,
                n_cols,
                [_random_quarter(rng) for _ in range(n_rows * n_cols)],
            )
        )
    tiles += [(4, 0, 2, 2, [0.0] * 4), (-1, 0, 1, 1, [1.0]), (0, 5, 21, 1, [1.0] * 21)]
    tiles += [
        (0, 6, 0, 0, []),
        (0, 7, 1, 1, None),
        (0, 8, 2, 2, [1.0]),
        (0, 9, 2**30, 2**30, []),
    ]
    return tiles + [
        (5 + n, 0, 1, 2, [1.0, value]) for n, value in enumerate(NOT_FINITE)
    ]


def _generate_grid_lines(rng: random.Random, n_rows: int, n_cols: int) -> list[str]:
    return [
        f"{i} {j} {_random_quarter(rng) or 1}"
        for i in range(n_rows)
        for j in range(n_cols)
    ]


def _generate_dense_lines(rng: random.Random) -> list[str]:
    corrections = ["52 3 0", "51 51 7", "160 1 2", "160 1 3"]
    return (
        _generate_grid_lines(rng, 53, 52)
        + BAD_CELL_LINES
        + UNUSUAL_CELL_LINES[:-1]
        + corrections
    )


def _generate_listed_graphs(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def make_ring(n):
        return [(i, (i + 1) % n) for i in range(n)]

    path = [(0, 1), (1, 2), (2, 3)]
    star = [(0, i) for i in range(9)]
    graphs = [
        *((n, []) for n in (-2, 0, 1, 2, 3, 40)),
        (0, [(0, 0)]),
        (1, [(0, 0)]),
        *((n, make_ring(n)) for n in (2, 3, 4, 21)),
        (4, path + [edge[::-1] for edge in path]),
        (9, star + [edge[::-1] for edge in star]),
        (6, [(rng.randrange(8), rng.randrange(8)) for _ in range(70)]),
        (
            41,
            [
                (rng.choice([38, rng.randrange(41)]), rng.randrange(41))
                for _ in range(120)
            ],
        ),
    ]
    files = [
        (index - 1, f"graph {index}.txt", n) for index, (n, _) in enumerate(graphs)
    ]
    lines = [(99, 0, "0 1 1")]
    for index, (n, edges) in enumerate(graphs):
        edge_lines = [f"{i} {j} {_random_quarter(rng)}" for i, j in edges]
        edge_lines += BAD_CELL_LINES + UNUSUAL_CELL_LINES if n == 41 else []
        lines += [(index - 1, *line) for line in _add_line_numbers(edge_lines)]
    return files, lines


def _generate_edge_observations(rng: random.Random) -> list[tuple]:
    edges = [(rng.randrange(20), rng.randrange(20)) for _ in range(70)]
    edges += [edge for i in range(1, 16) for edge in ((i, 0), (0, i + 3))]
    edges += [(i + 1, i) for i in range(19, 26)]
    edges += [
        (40, 41),
        (41, 42),
        (42, 40),
        (42, 43),
        (43, 44),
        (44, 43),
        (50, 50),
        (60, 61),
    ]
    edges += [(None, 1), (1, None), (-1, 70), (70, -1)]
    weights = [0.0, 0.25, 1.0, 1.0, 2.5, 4.0] * 3 + [-1.0, -0.0, *NOT_FINITE]
    return [
        (n - 3, *edge, rng.choice(weights), _random_timestamp(rng))
        for n, edge in enumerate(edges)
    ]


def _generate_line_items(rng: random.Random) -> list[tuple]:
    keys = [-1, 0, 0, 1, 2, 3, None]
    quantities = [1.0, 2.0, 5.0, 5.25, 9.0, -3.0, 0.0] * 2 + NOT_FINITE
    flags = ["A", "A", "R", "N", "a", None]
    return [
        (
            rng.randrange(-2, 9),
            *rng.choices(keys, k=2),
            rng.choice(quantities),
            rng.choice(flags),
        )
        for _ in range(160)
    ]
