"""Small input tables containing edge-case rows.

All data, including the malformed lines, is synthetic.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.plans.inputs import GAME_FIELDS, SALES_COLUMNS, SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

TITLES = [
    None,
    "",
    "unknown",
    "Song of the Deep II: Vol. 3",
    "The Wizard's Yo-Yo!",
    "Beach Volleyball",
    "Quest V - Gold",
    "Maze 2: Maze-Run",
    "five     spaces of of a a b",
    "Légends\nof\tКвиндар ゾルヴェク 🎲",
    "café ﬁx ＡＢ 𝒜𝒜",
    "x y z",
    "Dropped",
    "Blanked",
    "saga " * 700 + "finale",
]

GAME_COLUMN_VALUES = {
    "name": TITLES,
    "platform": ["DS", "DS", "DS", "ds", "DS ", "PSP", "a.b `c`", "", None],
    "year_of_release": [
        1992,
        1993,
        2000,
        2001,
        2001,
        2003,
        2021,
        2022,
        0,
        2**31 - 1,
        -(2**31),
        None,
    ],
    "genre": ["Action", "action", "Puzzle", "-", "1:", None],
    "publisher": ["Hot"] * 5
    + ["hot", "Émile", "", "P1", "P2", "P3", "P4", "null", None],
    "na_sales": [1.0, 2.5, 0.0, -0.0, None],
    "eu_sales": [0.1],
    "jp_sales": [None, nan],
    "other_sales": [1.0, 70000.0, inf],
    "global_sales": [0.0, 1.0, 3.0, 20.0, 55.0, 700.0, -3.0, nan, inf, None],
    "critic_score": [10.0, 55.5, 99.0, 0.0, -0.0, nan, -inf, None],
    "critic_count": [1e6 + 0.1, 1e6 + 0.2, 1e6 + 0.7, None],
    "user_score": [
        "tbd",
        "TBD",
        "7,5",
        "7.5",
        "0",
        "9",
        "8\n",
        " 8",
        "1e1",
        "-1",
        "٣",
        "",
        None,
    ],
    "user_count": [4.0, 5.0, 70412.0, inf, nan, None],
    "developer": ["Hot"] * 3 + ["D1", "D2", "D3, D4", "", None, None],
    "rating": ["E", "M", "", None],
}

TEST_LINES = [
    "Name,Platform,Year_of_Release,Genre",
    "",
    " ",
    "plain,DS,2004,Action,Pub,80,10,7.5,4,Dev,E",
    "plain,DS,2004,Action,Pub,80,10,7.5,4,Dev,E",
    '"a, ""b""",DS,2004.0,"N/A",,-1.5,NaN,tbd,"4", Dev ,""',
    '"unclosed,DS,2004,Action,Pub,80,10,7.5,4,Dev,E',
    'in"side,DS,2004,Action,Pub,80,10,7.5,4,Dev,E',
    '"after"wards,DS,2004,Action,Pub,80,10,7.5,4,Dev,E',
    "short,DS,2004",
    "long,DS,2004,Action,Pub,80,10,7.5,4,Dev,E,",
    "half year,DS,2004.5,Action,Pub,80,10,7.5,4,Dev,E",
    "huge year,DS,2147483648,Action,Pub,80,10,7.5,4,Dev,E",
    "lowest year,DS,-2147483648,Action,Pub,80,10,7.5,4,Dev,E",
    "exponent,DS,2004,Action,Pub,1e3,10,7.5,4,Dev,E",
    "padded,DS,2004,Action,Pub, 80,10,7.5,4,Dev,E",
    ",,,,,,,,,,",
    '"' + 'very ""long"", ' * 3000 + '",DS,2004,Action,Pub,80,10,7.5,4,Dev,E',
]
TRAIN_LINES = [
    "sold,DS,2004,Action,Pub,1,2,3,4,10,80,10,7.5,4,Dev,E",
    "words,DS,2004,Action,Pub,1,2,3,4,many,80,10,7.5,4,Dev,E",
    "nulls,n/a,NA,NULL,null,nan,,,,,,,,,,",
    *TEST_LINES[:4],
]

MODEL_OUTPUTS = [0.5, 1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0] * 3 + [
    -0.7,
    800.0,
    nan,
    inf,
    None,
]


def arrow_table(name, rows):
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    for name, rows in _generate_edge_case_rows(rng).items():
        rng.shuffle(rows)
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")


def _generate_games(rng, count, columns):
    records = [
        {column: rng.choice(GAME_COLUMN_VALUES[column]) for column in columns}
        for _ in range(count)
    ]
    records.append(
        records[0]
        | {"publisher": "Yearless", "developer": "Yearless", "year_of_release": None}
    )
    records.append(
        records[1]
        | {"publisher": f"Only {count}", "platform": f"Only {count}", "name": None}
    )
    records += records[:5] * 2
    return [(3 * i - 6, *record.values()) for i, record in enumerate(records)]


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 5)


def _loss_curves():
    curves = {
        (1, 1): [(1, 1.0), (2, 0.5), (3, 0.5), (501, 0.6), (502, 0.5), (503, 0.1)],
        (1, 2): [(1, 1.0), (700, 0.9), (701, nan), (702, None)],
        (2, 1): [(4000, 0.3), (4200, 0.4), (4499, 0.35), (9000, 0.5), (9001, 0.1)],
        (2, 2): [(1, nan), (2, -inf)],
        (3, 1): [(iteration, 1 / iteration) for iteration in range(1, 13000, 450)],
    }
    start = datetime(2024, 3, 1, 23, 59, 59)
    return [
        (*curve_key, iteration, loss, 0.1, start + timedelta(seconds=iteration % 2000))
        for curve_key, points in curves.items()
        for iteration, loss in points
    ]


def _generate_edge_case_rows(rng):
    lines_by_path = {
        "b/train.csv": TRAIN_LINES,
        "a/train.csv": TRAIN_LINES,
        "a/test.csv": TEST_LINES,
        "train.csv": TRAIN_LINES,
    }
    ranked_features = [
        "user_score",
        "global_sales",
        None,
        "fe_group_genre_rating_user_score_nunique",
        "fe_group_platform_genre_critic_count_std",
        "fe_group_genre_platform_critic_count_std",
        "fe_group_genre_rating_critic_score_mean",
        "fe_group_platform_developer_rating_fe_cat_year_fe_product_user_score_count_sum",
        "fe_group_1year_fe_cat_kmeans_user_count_max",
        "fe_tfidf_1_1_svd_name_0",
        "fe_publisher_count_svd_1",
        "fe_publisher_count_svd_399",
        "Critic_Score",
        "year_of_release",
        "user_score",
        "fe_is_tbd",
        "platform",
    ]
    row_counts = {
        "ensemble/b.csv": 52,
        "ensemble/a.csv": 50,
        "ensemble/Z.csv": 51,
        "ensemble/old/a.csv": 3,
        "ensemble/a.csv.bak": 2,
    }
    holdout_outputs = [
        (run, 3 * i, i % 3 + 1, rng.choice(MODEL_OUTPUTS))
        for run in ("a", "B", "c/d")
        for i in range(170)
    ]
    fold_outputs = [
        (3 * i, fold, rng.choice(MODEL_OUTPUTS))
        for i in range(60)
        for fold in range(1, 6)
    ]
    split_counts = [
        (run, fold, name, rng.choice([0, 1, 5, None]))
        for run in (1, 2)
        for fold in (1, 2, 4)
        for name in "abBé"
    ]
    vectors = [[rng.gauss(i % 4, 0.3) for _ in range(3)] for i in range(40)]
    vectors += [None, [], [1.0], [1.0, None, nan, 9.0], [inf, 0.0, 0.0]] + [
        [5.0, 5.0, 5.0]
    ] * 30
    return {
        "games_train": _generate_games(rng, 150, list(GAME_FIELDS)),
        "games_test": _generate_games(
            rng, 40, [column for column in GAME_FIELDS if column not in SALES_COLUMNS]
        ),
        "game_csv_lines": [
            (path, 2 * i, line)
            for path, lines in lines_by_path.items()
            for i, line in enumerate(lines)
        ],
        "title_fixes": [
            ("Dropped", "drop"),
            ("Dropped", "blank_year"),
            ("Blanked", "blank_year"),
            ("Blanked", "blank_year"),
            ("unknown", "drop"),
            ("x y z", "ignore"),
        ],
        "feature_ranking": [
            (2 * i, name, rng.choice([1.0, nan, None]))
            for i, name in enumerate(ranked_features)
        ],
        "submission_rows": [
            *(
                (path, i * i, rng.choice(MODEL_OUTPUTS))
                for path, count in row_counts.items()
                for i in range(count)
            ),
            *(("Ensemble/valid.csv", i, 1.0) for i in range(52)),
        ],
        "blend_weights": [
            (5, "ensemble/a.csv", 0.3),
            (2, "ensemble/b.csv", -0.5),
            (9, "ensemble/a.csv", 2.0),
        ],
        "holdout_outputs": _with_duplicates(rng, rng.sample(holdout_outputs, 480)),
        "fold_outputs": _with_duplicates(rng, rng.sample(fold_outputs, 290)),
        "eval_log": _with_duplicates(rng, _loss_curves()),
        "split_counts": _with_duplicates(rng, rng.sample(split_counts, 20)),
        "documents": list(enumerate(TITLES * 2)),
        "embeddings": list(enumerate(vectors)),
    }
