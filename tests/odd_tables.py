"""Small edge-case tables: nulls, ties, duplicates, boundary values, late rows and malformed text.

All data is synthetic, and the corrupt lines are intentional.
"""

import json

_SOURCE_FILES = [
    ("bj_20220923_b.csv", "bj", 2_000_000),
    ("bj_20220923_a.csv", "bj", 2_000_000),
    ("bj_20230401.csv", "bj", 1_000_000),
    ("bj_20240101.csv", "bj", 1_000_001),
    ("bj_202405019.csv", "bj", 3_000_000),
    ("bj_20231027.CSV", "bj", 3_000_000),
    ("bj_20230230.csv", "bj", 3_000_000),
    ("bj_latest.csv", "bj", 3_000_000),
    ("sh_20231027.csv", "sh", 3_000_000),
    ("bj_20240926.csv", "bj", 0),
]

_CSV_FILES = {
    "bj__export__20250101__1.csv": [
        "\ufeff,hhid,unit_price,total_price,hourseSize,hourseType,area,position,title",
        '0,1.0,50000,400,80,2室1厅,朝阳区,柳岸,"a, ""b""\nc"',
        "1,1,51000,408,80,2室1厅,朝阳区,柳岸,repeat",
        "2,2.9,60000,480,80,3室,柳岸,柳岸, spaced ",
        "",
        "3,none,60000,480,80,3室,海淀,,",
        "4,4,60000",
        '5,5,60000,480,80,1室,海淀,"",too,long',
        ",,,,,,,,",
    ],
    "bj__export__20250101__2.csv": [
        '"hourseSize",area,hourseType,total_price,extra,unit_price,hhid',
        "80,某小区,2室,410,x,52000,1",
    ],
    "sh__export__20250201__1.csv": ["hhid,unit_price,total_price,hourseSize"],
    "bj__export__20250230__1.csv": [
        "hhid,unit_price,total_price,hourseSize",
        "7,50000,400,80",
    ],
    "20250301.csv": ["hhid, unit_price,total_price", "8,50000,400"],
}

_HOLDOUT = [
    *[
        (100 + n, 30_000.0 + 997 * n, 29_000.0 + 1_103 * n, 31_000.0, 60_000.0)
        for n in range(41)
    ],
    *[(5_000 + n, 120_000.0, 110_003.0 + n, None, None) for n in range(30)],
    (1, 50_000.0, 55_000.0, 50_000.0, 50_000.0),
    (2, 50_000.0, 80_000.0, None, 70_000.0),
    (3, 50_000.0, -10.0, 100.0, None),
    (4, 0.0, 1_000.0, 2_000.0, 500.0),
]

_LEDGER_LINES = [
    '\ufeff{"exp_id": "a", "split": "time", "holdout_mae": 8000}',
    {
        "exp_id": "b",
        "features": "full+te",
        "holdout_mae": 60.5,
        "ts": "2025-01-02T03:04:05-05:00",
    },
    {"exp_id": "c", "features": "full", "split": "random", "holdout_mae": 7000},
    {"exp_id": "d", "features": "full+te", "split": "time", "holdout_mae": 9000},
    '{"exp_id": "e", "features": "full+te", "holdout_mae": 1',
    {"features": "full+te", "split": None, "holdout_mae": None},
    {"split": "time"},
    {"exp_id": "f", "holdout_mae": "5000"},
    "[1, 2]",
    " ",
]

_FULL_METADATA = {
    "trained_at": "2025-05-01T08:00:00+08:00",
    "feature_cols": ["rooms", "halls"],
    "cat_maps": {"bizcircle": ["柳岸", "", "__other__"]},
    "te": {"cols": ["community"], "k": 20},
    "conformal": {"q_lo_adj": -5, "q_hi_adj": None},
}
