"""Builders for small test datasets. All names, titles and malformed records are synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tunemart.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, to_epoch_ms
from tunemart.schemas import LOG_KEYS, SONG_FIELDS
from tunemart.sources.deliveries import SCHEMAS, read_table, stream_table
from tunemart.sources.feeds import LOGS
from tunemart.sources.raw_files import stream_texts

NOON_MS = to_epoch_ms(datetime(2018, 11, 15, 12))


def at(timestamp):
    """Convert an ISO 8601 UTC timestamp to epoch milliseconds."""
    return to_epoch_ms(datetime.fromisoformat(timestamp))


def from_epoch_ms(ms):
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def make_play(**overrides):
    """Build a play event that matches the default ``song()`` record, with optional field overrides."""
    record = {
        "artist": "Alma Reed",
        "auth": "Logged In",
        "firstname": "Ida",
        "gender": "F",
        "iteminsession": 0,
        "lastname": "Moss",
        "length": 218.5,
        "level": "free",
        "location": "Eastby, North",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1.5e12,
        "sessionid": 10,
        "song": "Low Tide",
        "status": 200,
        "ts": NOON_MS,
        "useragent": "App/1.0 (Phone; rev 2)",
        "userid": 1,
        "arrived_at": datetime(2018, 11, 15, 13),
    }
    return record | overrides


def song(**overrides):
    record = {
        "num_songs": 1,
        "artist_id": "AR1",
        "artist_name": "Alma Reed",
        "artist_latitude": 51.5,
        "artist_longitude": -0.7,
        "artist_location": "Westby",
        "song_id": "SO1",
        "title": "Low Tide",
        "duration": 218.5,
        "year": 1999,
        "arrived_at": datetime(2018, 1, 1),
    }
    return record | overrides


def make_log_line(**overrides):
    record = make_play(**overrides)
    return json.dumps({key: record[key.lower()] for key in LOG_KEYS.names})


def make_song_json(**overrides):
    record = song(**overrides)
    return json.dumps({key: record[key] for key in SONG_FIELDS})


def make_df(spark, table, rows):
    """Create a DataFrame from dict rows using the given input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def local(spark, column_names, rows):
    """Create a DataFrame from tuples and space-separated column names."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), column_names.split())
    )


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def make_file_backed_df(spark, data_dir, table, rows):
    """Create a DataFrame like ``make_df``, but backed by a Parquet file in ``data_dir``."""
    write_table(Path(data_dir) / f"{table}.parquet", table, rows)
    return read_table(spark, str(data_dir), table)


def write_input_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(Path(data_dir) / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def write_files(base_dir, lines_by_path):
    """Write text files under ``base_dir`` from a mapping of relative paths to lists of lines."""
    for relative_path, lines in lines_by_path.items():
        file_path = Path(base_dir) / relative_path
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(base_dir)


class LandingZone:
    """A streaming source directory where each delivery is read as a separate micro-batch."""

    def __init__(self, spark, folder, table="log_records"):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.deliveries = 0

    def deliver(self, rows):
        self.deliveries += 1
        write_table(
            self.folder / f"{self.table}.parquet" / f"{self.deliveries}.parquet",
            self.table,
            rows,
        )
        if self.table == "log_lines":
            return stream_texts(self.spark, str(self.folder), LOGS, files_per_batch=1)
        return stream_table(self.spark, str(self.folder), self.table, files_per_batch=1)


def generate_edge_case_tables(seed=1):
    """Generate low-cardinality tables with frequent ties, duplicates, nulls and boundary values."""
    rng = random.Random(seed)
    songs = _generate_edge_case_songs(rng, 300)
    log_records = _generate_edge_case_log(rng, 4000)
    users = {
        (
            rng.randrange(2, 12),
            rng.choice(["Ida", None]),
            rng.choice(["Moss", "moss"]),
            "F",
            rng.choice(_LEVELS),
        )
        for _ in range(16)
    }
    checks = product(
        ("count", "null", "NULL"), ("userid", "artist_id", "*", "TS", None) * 2
    )
    rules = [
        (
            rule_id,
            rng.choice(["songplays", "users", "artists", "Songs"]),
            check_type,
            column,
            rng.choice([0, 1, 10**6]),
        )
        for rule_id, (check_type, column) in enumerate(checks)
    ]
    return {
        "log_records": log_records,
        "song_records": songs,
        "log_lines": _generate_edge_case_lines(rng, log_records[:600]),
        "song_files": _generate_edge_case_files(
            rng, _generate_edge_case_songs(rng, 150)
        ),
        "stored_users": [
            dict(zip(SCHEMAS["stored_users"].names, row, strict=True))
            for row in sorted(users, key=str)
        ],
        "check_rules": [
            dict(zip(SCHEMAS["check_rules"].names, row, strict=True)) for row in rules
        ],
        "json_paths": [
            {"path_no": 10 * n, "json_path": f"$['{key}']"}
            for n, key in enumerate(LOG_KEYS.names)
        ],
    }


def generate_extreme_value_tables(seed=1):
    """Generate edge-case tables with about 20% of log and song numbers and timestamps set to extreme values."""
    rng = random.Random(seed)
    tables = generate_edge_case_tables(seed)
    ints = [-(2**31), 2**31 - 1]
    longs = [-(2**63), 2**63 - 1, 0, -1]
    doubles = [1.7e308, -1.7e308, 5e-324, 1e18, -0.0]
    extremes = {
        **dict.fromkeys(("iteminsession", "status", "year", "num_songs"), ints),
        **dict.fromkeys(
            (
                "length",
                "registration",
                "duration",
                "artist_latitude",
                "artist_longitude",
            ),
            doubles,
        ),
        **dict.fromkeys(("userid", "sessionid"), longs),
        "ts": [
            *longs,
            at("0001-01-01"),
            at("1582-10-10"),
            at("9999-12-31 23:59:59.999"),
        ],
        "arrived_at": [
            datetime(1900, 1, 1),
            datetime(2999, 12, 31, 23, 59, 59, 999_999),
        ],
    }
    for table in ("log_records", "song_records"):
        for row in tables[table]:
            row.update(
                {
                    key: rng.choice(extremes[key])
                    for key in row
                    if key in extremes and rng.random() < 0.2
                }
            )
    return tables | {
        "log_lines": _generate_edge_case_lines(rng, tables["log_records"][:600])
    }


_ARTISTS = (
    ["Alma Reed"] * 6
    + ["Bo", "Cy"] * 2
    + ["alma  reed ", "Zoë", "Zoe\N{COMBINING DIAERESIS}"]
)
_ARTISTS += ["\N{MUSICAL NOTE}", "\N{FULLWIDTH TILDE}", "", None]
_TITLES = ["Low Tide"] * 4 + ["low\ttide", "Café", "a", "", "é" * 129, None]
_TYPOS = ["Lw Tide", "Low Tidee!", "Lox Tyde", "Cafe", "ab", "é" * 127, "Slow Ride"]
_LENGTHS = [218.5] * 5 + [
    218.9,
    216.5,
    220.5,
    1.0,
    0.0,
    -0.5,
    3600.0,
    86400.0,
    86400.5,
    None,
]
_LEVELS = ["free", "free", "paid", "paid", "Paid", None]
_PAGES = ["NextSong"] * 14 + ["Upgrade", "Submit Upgrade", "Home", "nextsong", None]
_USER_AGENTS = [
    '"App (Phone; rev 2)"',
    "App ( Car )",
    "App ()",
    "App (open",
    "A) (B (C; D)",
    "plain",
    None,
]
_MALFORMED_LINES = [
    "",
    " \t",
    "upload stopped",
    '"ping"',
    "[1]",
    '{"artist": "cut',
    '{"ts": 1.5, "year": "1999"}',
    "{} {}",
]
# These dates cover a daylight saving time transition, a Sunday, and month and year boundaries.
_DAYS = [
    "2018-10-31",
    "2018-11-01",
    "2018-11-04",
    "2018-11-11",
    "2018-11-30",
    "2018-12-31",
    "2019-01-01",
    "2019-03-10",
]


def _generate_edge_case_songs(rng, count):
    songs = [
        song(
            artist_id=rng.choice(
                [
                    "AR1",
                    "AR2",
                    "007",
                    "a/b=c %41",
                    "",
                    None,
                    *(f"AR{n}" for n in range(3, 9)),
                ]
            ),
            artist_name=rng.choice(_ARTISTS),
            artist_latitude=rng.choice([51.5, 51.9, -0.5, 90.0, 95.0, None]),
            artist_longitude=rng.choice([-0.7, -180.0, 181.0, None]),
            artist_location=rng.choice(["Westby", "westby", "", None]),
            song_id=rng.choice([None, *(f"SO{n}" for n in range(60))]),
            title=rng.choice(_TITLES),
            duration=rng.choice(_LENGTHS),
            year=rng.choice([1999, 2000, 0, None]),
            arrived_at=datetime.fromisoformat(
                rng.choice(["2018-09-30", "2018-10-01", *_DAYS])
            ),
        )
        for _ in range(count)
    ]
    return songs + rng.sample(songs, count // 10)


def _generate_edge_case_log(rng, count):
    log_records = []
    while len(log_records) < count:
        ts = at(rng.choice(_DAYS)) + rng.randrange(-2, 7) * 30 * MINUTE_MS
        ts += rng.choice([0, 0, 0, 1, -1, 999, 109_250])
        record = make_play(
            artist=rng.choice([*_ARTISTS, "Nobody"]),
            song=rng.choice(_TITLES * 3 + _TYPOS),
            length=rng.choice(_LENGTHS),
            page=rng.choice(_PAGES),
            ts=None if rng.random() < 0.02 else ts,
            userid=rng.choice([1, 1, 1, 2, 3, 4, None, rng.randrange(5, 60)]),
            sessionid=rng.choice([None, 1, *[ts // (2 * HOUR_MS)] * 8]),
            iteminsession=rng.choice([None, -1, 0, 1, 2, 5, 70_000, 2**31 - 1]),
            level=rng.choice(_LEVELS),
            gender=rng.choice(["F", "F", "M", None]),
            lastname=rng.choice(["Moss", "Moss", "moss", None]),
            location=rng.choice(["Eastby, North", "", None]),
            status=rng.choice([200, 400, 404, None]),
            useragent=rng.choice(_USER_AGENTS),
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            delay_ms = rng.choice(
                [0, HOUR_MS, HOUR_MS, DAY_MS, DAY_MS + 1, 40 * DAY_MS, -5 * DAY_MS]
            )
            log_records.append(record | {"arrived_at": from_epoch_ms(ts + delay_ms)})
    return log_records


def _generate_edge_case_lines(rng, log_records):
    paths = [
        "log_data/2018/11/clean.json",
        "log_data/2018/11/a.json",
        "log_data/2018/11/retry/a.json",
    ]
    paths += ["log_data/2018/12/b.json", "log_data/2018/12/b.json.bak", "other.json"]
    lines = [{"file_path": "log_data/2018/10/blank.json", "line": " "}]
    for record in log_records + log_records[:40]:
        user_id = rng.choice([record["userid"], str(record["userid"]), "", "guest", -1])
        lines.append(
            {
                "file_path": rng.choice(paths),
                "line": make_log_line(**record | {"userid": user_id}),
            }
        )
    lines += [
        {"file_path": rng.choice(paths[1:]), "line": text}
        for text in _MALFORMED_LINES * 2
    ]
    rng.shuffle(lines)
    return [
        line | {"line_no": n, "arrived_at": from_epoch_ms(NOON_MS + n)}
        for n, line in enumerate(lines, start=1)
    ]


def _generate_edge_case_files(rng, songs):
    path_templates = ["song_data/A/B/C/{}.json"] * 6 + [
        "song_data/A/B/{}.json",
        "song_data/A/B/C/{}.json.bak",
        "{}.json",
    ]
    bodies = [(make_song_json(**record), record["arrived_at"]) for record in songs]
    bodies += [(text, from_epoch_ms(NOON_MS)) for text in _MALFORMED_LINES]
    return [
        {
            "file_path": rng.choice(path_templates).format(index),
            "body": body,
            "arrived_at": arrived_at,
        }
        for index, (body, arrived_at) in enumerate(bodies)
    ]


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
