"""A Spark and DuckDB query runner, and generators for small synthetic edge-case tables."""

import os
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from clustally.plans.catalog import all_queries
from clustally.plans.points_sql import is_valid_point
from clustally.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


class QueryRunner:
    """Runs Spark queries and DuckDB SQL against the same folder of Parquet tables."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.duckdb = duckdb.connect()
        for name in SCHEMAS:
            if os.path.exists(path := f"{folder}/{name}.parquet"):
                self.duckdb.sql(f"CREATE VIEW {name} AS FROM '{path}'")

    def query(self, name):
        return all_queries()[name](self.spark, self.folder)

    def run(self, name):
        return self.query(name).collect()

    def sql(self, statement):
        return self.duckdb.sql(statement).fetchall()

    def points(self, table, dims, *columns, point="point", where="true"):
        """Return a matrix of valid points, then one array per column, ordered by ``columns[0]``."""
        rows = self.sql(
            f"""SELECT CAST({point} AS DOUBLE[]), {", ".join(columns)} FROM {table}
                WHERE {is_valid_point(point, dims)} AND {where} ORDER BY {columns[0]}"""
        )
        return tuple(np.array(column) for column in zip(*rows))


def write_rows(path, table, rows):
    """Write tuples as one Parquet file with the schema of ``table``."""
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_empty_tables(folder):
    for table in SCHEMAS:
        rows = (
            _make_initial_centers(np.random.default_rng(0))
            if table == "start_centers"
            else []
        )
        write_rows(folder / f"{table}.parquet", table, rows)


def write_awkward_tables(folder):
    """Write synthetic tables that deliberately include malformed lines and invalid values."""
    builders = {
        "reviews": _reviews,
        "review_feed": _make_review_feed,
        "review_lines": _make_review_lines,
        "pickup_lines": _make_pickup_lines,
        "point_lines": _make_point_lines,
        "corpus_lines": _make_corpus_lines,
        "documents": _documents,
        "embeddings": _make_embeddings,
        "pickups": _make_pickups,
        "feature_points": _make_feature_points,
        "clustered_sets": _make_clustered_sets,
        "start_centers": _make_initial_centers,
    }
    for table, build_rows in builders.items():
        random = np.random.default_rng(7)
        rows = build_rows(random)
        write_rows(
            folder / f"{table}.parquet",
            table,
            [rows[i] for i in random.permutation(len(rows))],
        )


def make_blobs(random, sizes, dims, spread=1.0):
    """Generate (point, label) pairs from Gaussian blobs centered 20 apart on every axis."""
    return [
        ((20.0 * label + spread * random.normal(size=dims)).round(3).tolist(), label)
        for label, size in enumerate(sizes)
        for _ in range(size)
    ]


def _invalid_points(dims):
    prefix = [1.0] * (dims - 1)
    return [
        None,
        [],
        prefix,
        [*prefix, 1.0, 1.0],
        *([*prefix, invalid] for invalid in (None, NAN, INF, -INF)),
    ]


def _random_reviews(random, count, start_ts):
    """Generate skewed reviews: about a third share one user, and about a third one product."""
    return [
        (
            "hit" if random.random() < 1 / 3 else f"p{random.integers(150)}",
            "guest" if random.random() < 1 / 3 else f"u{random.integers(90)}",
            float(random.integers(1, 6)),
            start_ts + 86_400 * int(random.integers(count)),
        )
        for _ in range(count)
    ]


def _edge_case_reviews():
    ids = ["", " p1", "P1", "x" * 300, "～", "\U0001f600", "0", "1"]
    timestamps = [
        None,
        0,
        -1,
        1_700_000_000_000,
        4_102_444_799,
        4_102_444_800,
        -(2**63),
        2**63 - 1,
    ]
    return [
        (None, "u1", 4.0, 5),
        ("p1", None, 4.0, 5),
        *(
            ("p1", "u1", rating, 5)
            for rating in (None, NAN, INF, -INF, 0.0, 6.0, 2.5, -3.0)
        ),
        *((product_id, "picky", 5.0, 1_577_836_799) for product_id in ids),
        *(("p2", user_id, 2.0, 1_577_836_800) for user_id in ids),
        *(("p3", user_id, 3.0, ts) for ts in timestamps for user_id in ("guest", "u2")),
        *[("flop", "picky", 1.0, 1_577_836_799)] * 40,
    ]


def _reviews(random):
    return _random_reviews(random, 600, 1_560_000_000) + _edge_case_reviews()


def _make_review_feed(random):
    received_at = datetime(2024, 3, 10, 2, 30)
    received_ts = 1_710_037_800
    reviews = (
        _random_reviews(random, 60, received_ts - 30 * 86_400)
        + _edge_case_reviews()[:45]
    )
    reviews += [
        ("new", "newcomer", 4.0, received_ts - delay) for delay in (604_800, 604_801)
    ]
    messages = [
        (i, 1 + i % 3, received_at, *review) for i, review in enumerate(reviews)
    ]
    just_past_cutoff = received_at + timedelta(microseconds=1)
    messages.append((-5, 7, just_past_cutoff, "new", "u3", 1.0, received_ts - 604_800))
    return messages + messages[::9] + messages[:1] * 50


def _assign_lines_to_files(lines, file_names):
    return [(i, file_names[i % len(file_names)], line) for i, line in enumerate(lines)]


def _make_review_lines(random):
    ratings = [
        "4",
        " 4.0\t",
        "+4e0",
        ".5",
        "4.",
        "-0.0",
        "",
        '"4"',
        "4 stars",
        "4.0f",
        "4d",
        "NaN",
    ]
    ratings += ["Infinity", "1e999", "0x1p2", "٤", "1_0", "4 ", ".", "e3", "4\u0085"]
    timestamps = [
        "",
        " 12 ",
        "+7",
        "-7",
        "1.0",
        "noon",
        str(2**63),
        str(-(2**63)),
        "٧",
        "0" * 30,
    ]
    lines = [",".join(map(str, review)) for review in _random_reviews(random, 120, 0)]
    lines += [f"p1,u1,{rating},9" for rating in ratings] + [
        f"p2,u2,3,{ts}" for ts in timestamps
    ]
    lines += [
        "",
        " ",
        "p,u",
        "p;u;4;1",
        "product,user,rating,ts",
        '"a,b",u,4,1',
        ",,5",
        '"p", u ,2',
    ]
    lines += ["p,u,5,1," + "x" * 4000] + ["p9,u9,1,1"] * 12
    return _assign_lines_to_files(
        lines, ["a.csv", "b c+%41=#.csv", "007", "_d.csv.gz"]
    ) + [(-1, "junk.csv", "?")]


def _make_pickup_lines(random):
    lines = [f"{x},{y},{label}" for (x, y), label in make_blobs(random, [90, 9, 1], 2)]
    lines += [
        "\t1e0 , +.5,  02 ",
        "1,2,-0",
        "1,2,+1",
        "",
        "2",
        "lat,lon,cluster",
        "1,2",
        "1,2,3,0",
    ]
    lines += [
        "1,,2",
        "1,2,0,",
        "NaN,2,0",
        "1d,2,0",
        "1e999,2,0",
        "1 2,3,0",
        "1,2," + "9" * 30,
    ]
    lines += [f"1,2,{label}" for label in ("1.0", "-1", "3", "", "1e0")]
    return _assign_lines_to_files(lines, ["a.csv", "b.csv"])


def _make_point_lines(random):
    lines = [" ".join(map(str, point)) for point, _ in make_blobs(random, [12] * 9, 3)]
    lines += [
        "\t 1e0 +2 -.3\t",
        "1\t 2 \f3",
        "",
        " ",
        "# x y z",
        "1  2 3",
        "1\t2\t3",
        "1,2,3",
        "1 2",
    ]
    lines += ["1 nan 3", "1 2 1e999", "1 2 3f", " ".join(["1.5"] * 20_000)] + [
        "0 0 0"
    ] * 40
    return _assign_lines_to_files(lines, ["a.txt", "b.txt.gz"])


def _make_texts(random):
    topics = [
        [f"{stem}{i}" for i in range(12)]
        for stem in ("ka", "lo", "mi", "nu", "po", "ré")
    ]
    texts = [" the ".join(random.choice(topics[i % 6], 15)) for i in range(90)]
    texts += ["", " ", "  to  be ", "Be be be, be\tbe be be", "é é \U0001f600 ～ ～"]
    return (
        texts
        + ["w" * 3000, " ".join(f"n{i % 700}" for i in range(3000))]
        + texts[:1] * 10
    )


def _make_corpus_lines(random):
    return [
        (i, (1, 2, 5)[i % 3], f"part {i % 4}.txt", text)
        for i, text in enumerate(_make_texts(random))
    ]


def _documents(random):
    rows = [
        (text, ("en", "EN", None)[i % 3], ("web", None)[i % 2])
        for i, text in enumerate(_make_texts(random))
    ]
    rows += [(None, "en", "web"), (None, "xx", "mute"), ("one\ntwo three", "en", "")]
    return [(i, *row) for i, row in enumerate(rows)]


def _make_embeddings(random):
    rows = [(point, 0) for point in _invalid_points(64)]
    rows += [
        (point, label - 1)
        for point, label in make_blobs(random, [2, 20, 12], 64, spread=9.0)
    ]
    rows += [([0.0] * 64, 1), ([1.0] * 64, None), ([1e-30] * 64, 7), rows[8]]
    return [(i, *row) for i, row in enumerate(rows)]


def _make_pickups(random):
    labels = (0, 1, 4, 20)
    rows = [
        ([31.4 + x / 999, -41.3 + y / 999], labels[i])
        for (x, y), i in make_blobs(random, [450, 60, 31, 8], 2, 8)
    ]
    rows += [([31.1, -41.7], 5)] * 30 + [
        ([31.45, -41.25], 6),
        ([31.46, -41.24], 0),
        ([31.9, -41.0], 1),
    ]
    rows += [([31.41, -41.31], label) for label in (None, -1)] + [
        (p, 9) for p in _invalid_points(2)
    ]
    timestamps = [
        None,
        datetime(2024, 1, 31, 23, 59),
        datetime(2024, 3, 10, 2, 15),
        datetime(2024, 4, 1),
    ]
    timestamps += [datetime(2024, 3, 10, 3, 59), datetime(1969, 12, 31, 23, 30)]
    return [
        (
            2**33 + 3 * i,
            point,
            label,
            (0, 1, 1, 2, 2, 2, None, -1)[random.integers(8)],
            timestamps[random.integers(6)],
        )
        for i, (point, label) in enumerate(rows)
    ]


def _make_feature_points(random):
    points = [
        point[:-1] + [0.1]
        for point, _ in make_blobs(random, [80, 40, 30, 20, 10, 5], 12, spread=4.0)
    ]
    points = _invalid_points(12) + points + points[:1] * 90
    return [(i, (2, 3, 3, 7)[i % 4], point) for i, point in enumerate(points)] + [
        (999, 1, points[-1])
    ]


def _make_initial_centers(random):
    """Generate centers, including one far from all points, two identical and two invalid."""
    centers = [point for point, _ in make_blobs(random, [2, 1, 1], 12, spread=6.0)]
    centers += [[900.0] * 12, centers[2], [NAN] * 12, [1.0]]
    return [(2**32 + 2 * i, center) for i, center in enumerate(centers)]


def _make_clustered_sets(random):
    datasets = [
        make_blobs(random, [90, 70, 40], 2)
        + [(point, 0) for point in _invalid_points(2)],
        [
            ([x + 1e7 for x in point], 3 * label)
            for point, label in make_blobs(random, [6, 5, 1], 3)
        ],
        make_blobs(random, [4, 4], 200),
        make_blobs(random, [5, 5], 1)
        + [([0.5], None), ([0.5], -1), ([9.0], 2**31 - 1)],
        make_blobs(random, [9], 4),
        [([0.1, 0.7], i % 3) for i in range(61)],
        [([0.0], 0), ([1.0], 1), ([1.0, 2.0], 0), ([3.0, 4.0], 1)],
        [(None, 0), ([NAN], 1)],
        [([1.0], None), ([2.0], None)],
    ]
    rows = [
        (set_id, *row) for set_id, dataset in enumerate(datasets) for row in dataset
    ]
    return [(i, *row) for i, row in enumerate(rows)]
