"""Small hand-built tables with known answers.

Readings: a cell's first reading is at 08:00 and its second at 20:00; a
missing cell has no row and None is a row whose value is NULL.  The tag
GHOST has no rows at all.
"""

from __future__ import annotations

import datetime as dt

CATALOG_SCHEMA = "tag string, tag_class string, calc_type string, params string, formula string"
READINGS_SCHEMA = "tag string, ts timestamp_ntz, value double, received_at timestamp_ntz"

# day -> {tag: [values]}
GOLDEN = {
    1: {"A": [10.0, 7.0], "B": [4.0], "C": [2.0]},
    2: {"A": [6.0], "C": [3.0]},
    3: {"B": [5.0], "C": [2.0]},
    4: {"A": [0.0], "B": [-8.0, -2.0], "C": [4.0]},
    5: {"A": [9.0, None], "B": [0.0], "C": [1.0]},
    6: {"Z": [99.0]},
    7: {"A": [None]},
    8: {"A": [0.0], "B": [0.0], "C": [5.0]},
}


def day(d: int) -> dt.date:
    return dt.date(2024, 1, d)


def golden_readings(spark):
    rows = []
    for d, cells in GOLDEN.items():
        for tag, values in cells.items():
            for i, v in enumerate(values):
                ts = dt.datetime(2024, 1, d, 8 + 12 * i)
                rows.append((tag, ts, v, ts + dt.timedelta(minutes=1)))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def catalog(spark, rows):
    """rows: (tag, calc_type, params[, formula[, tag_class]])."""
    full = []
    for r in rows:
        tag, calc_type, params = r[0], r[1], r[2]
        formula = r[3] if len(r) > 3 else None
        tag_class = r[4] if len(r) > 4 else "Calc"
        full.append((tag, tag_class, calc_type, params, formula))
    return spark.createDataFrame(full, CATALOG_SCHEMA)
