"""Small synthetic rental tables that cover edge cases for the tests."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabflow.queries.rentals import LIST_COLUMNS, RENTALS, SCHEMAS
from tests.support import INF, NAN

VERSIONS = [f"24{month:02}01_120000" for month in range(1, 7)]
START_TIME = datetime(2024, 3, 1)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "clear ",
    "Clear",
    "café",
    "café",
    "ｆog",
    "\U0001f327",
    "it's \\ here",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf\r",
    "#x",
    "Overall",
    "weather:clear",
    "null",
    "long " * 900,
]

_LINEITEM_SCHEMA = """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
    l_quantity double, l_extendedprice double, l_discount double, l_tax double,
    l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"""


def write(output_dir, tables):
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_table(path, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name, _LINEITEM_SCHEMA)))
    pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=100)


def full(seed=7):
    """Generate all tables, each with its rows in random order."""
    rng = random.Random(seed)
    tables = {
        "rental_examples": _generate_examples(rng),
        "raw_rentals": _generate_raw_rows(rng),
        "serving_requests": _add_duplicates(rng, _generate_requests(rng)),
        "csv_lines": _generate_csv_lines(),
        "feature_lists": _add_duplicates(rng, _generate_list_rows(rng)),
        "trial_reports": _add_duplicates(rng, _generate_trial_reports(rng)),
        "store_objects": _generate_storage_objects(),
        "deploy_calls": _add_duplicates(rng, _generate_calls(rng)),
        "saved_models": _models(rng),
        "schema_rules": _generate_feature_rules(),
        "lineitem": _generate_line_items(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def barren():
    """Generate a dataset with no train rows, no deployed model, one raw row and most tables empty."""
    tables = full()
    return dict.fromkeys(tables, []) | {
        "rental_examples": [
            row for row in tables["rental_examples"] if row["split"] == "val"
        ],
        "raw_rentals": tables["raw_rentals"][:1],
        "lineitem": tables["lineitem"][:1],
        "saved_models": [
            model | {"deployed_at": None} for model in tables["saved_models"]
        ],
    }


def _maybe_inject_edge_case(rng, value, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else value


def _add_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)


def _generate_hourly_record(rng):
    def random_string(*choices):
        return _maybe_inject_edge_case(rng, rng.choice(choices), EDGE_CASE_STRINGS)

    def random_float():
        return _maybe_inject_edge_case(
            rng, round(rng.gauss(15, 8), 1), [None, NAN, INF, -INF, 0.0, -0.0, -99.0]
        )

    def random_int():
        return _maybe_inject_edge_case(rng, rng.randrange(100), [None, 0, -1, 255])

    return {
        "area": random_string("north", "north", "south", "east"),
        "station_id": random_int(),
        "datetime": random_string(
            str(START_TIME + timedelta(hours=rng.randrange(2000)))
        ),
        "season": random_string("spring", "summer", "fall", "winter"),
        "weather": random_string("clear", "clear", "cloudy", "light rain"),
        "daytype": random_string("workingday", "weekend", "holiday"),
        **{name: random_float() for name in ("temp", "atemp", "windspeed")},
        **{
            name: random_int() for name in ("humidity", "casual", "registered", "count")
        },
    }


def _generate_examples(rng):
    """Generate examples per data version. The first has no train rows and the last has no test rows."""
    default_splits = ["train", "train", "train", "val", "test"]
    version_specs = [
        (10, ["val", "test"], {}),
        (60, default_splits, {"humidity": 50, "season": "spring"}),
        (260, default_splits, {}),
        (40, default_splits, {"atemp": None, "weather": None}),
        (40, default_splits, {"windspeed": 0.1}),
        (10, ["train"], {}),
    ]
    rows = [
        _generate_hourly_record(rng)
        | {"data_version": version, "split": rng.choice(splits)}
        | overrides
        for version, (size, splits, overrides) in zip(VERSIONS, version_specs)
        for _ in range(size)
    ]
    return [row | {"example_id": 3 * index - 50} for index, row in enumerate(rows)]


def _generate_raw_rows(rng):
    ids = {
        -(2**63),
        2**63 - 1,
        *range(40),
        *(rng.randrange(-(2**62), 2**62) for _ in range(95)),
    }
    return [
        _generate_hourly_record(rng)
        | {
            "row_id": row_id,
            "datetime": rng.choice([*EDGE_CASE_STRINGS, "2023-01-01 00:00:00"]),
        }
        | {
            name: rng.choice([1, 2, 3, 4, 0, -7, None])
            for name in ("season", "weather")
        }
        | {name: rng.choice([0, 1, 1, 2, None]) for name in ("holiday", "workingday")}
        for row_id in sorted(ids)
    ]


def _generate_requests(rng):
    """Generate requests, some before any deployment or exactly at one. One day has all-null weather."""
    rows = []
    for request_id in range(150):
        day = rng.choice([-1, 0, 1, 2, 5, 40])
        requested_at = START_TIME + timedelta(
            days=day, hours=rng.choice([0, 12, 23.9999])
        )
        overrides = {"weather": None, "area": "new"} if day == 2 else {}
        rows.append(
            _generate_hourly_record(rng)
            | {"request_id": request_id, "requested_at": requested_at}
            | overrides
        )
    return rows


def _generate_list_rows(rng):
    rows = []
    for record_id in range(240):
        version = rng.choice([*VERSIONS[:3], *VERSIONS[:1] * 5])
        row = {"record_id": record_id, "data_version": version}
        for name in LIST_COLUMNS:
            size = (
                1
                if version == VERSIONS[1]
                else _maybe_inject_edge_case(rng, 1, [None, 0, 2, 14])
            )
            row[name] = (
                None
                if size is None
                else [_generate_hourly_record(rng)[name] for _ in range(size)]
            )
        rows.append(
            row | ({"atemp": None, "season": []} if version == VERSIONS[2] else {})
        )
    return rows


def _generate_trial_reports(rng):
    return [
        {
            "job_id": job_id,
            "trial_id": trial_id,
            "step": step,
            "rmse": (
                NAN
                if job_id == 0
                else _maybe_inject_edge_case(
                    rng, rng.randrange(8) / 2, [None, NAN, INF, -INF]
                )
            ),
            "reported_at": START_TIME,
            "batch_size": 8 * job_id,
            **{f"hidden_units_{layer}": 8 + layer * trial_id for layer in (1, 2, 3)},
        }
        for job_id, num_trials in enumerate([2, 1, 2, 3, 4, 4, 15])
        for trial_id in range(num_trials)
        for step in rng.sample(range(16, 129, 16), 5)
    ]


def _generate_calls(rng):
    return [
        {
            "call_id": call_id,
            "called_at": START_TIME + timedelta(hours=rng.randrange(12)),
            "code_version": rng.choice(["v1", "V1", "v1 ", "", "café/x"]),
            "data_version": rng.choice(VERSIONS[:3]),
            "model_version": rng.choice(VERSIONS[:2]),
            "trial_id": rng.choice([1, 2, None]),
            "deployment_flag": rng.choice(
                ["OK", "OK", "OK", "KO", "ok", "OK ", "", None]
            ),
        }
        for call_id in range(100)
    ]


def _models(rng):
    def generate_model(hidden_units):
        vocabularies = {
            "season_vocab": rng.sample(["spring", "summer", "fall", "winter", ""], 4),
            "weather_vocab": rng.sample(["clear", "cloudy", "café", "light rain"], 3),
            "daytype_vocab": rng.sample(["workingday", "weekend"], rng.randrange(3)),
        }
        shapes = pairwise([4 + sum(map(len, vocabularies.values())), *hidden_units, 1])
        layers = [
            {
                "weights": [
                    [rng.gauss(0, 1) for _ in range(output_dim)]
                    for _ in range(input_dim)
                ],
                "bias": [rng.gauss(1, 1) for _ in range(output_dim)],
            }
            for input_dim, output_dim in shapes
        ]
        stds = [rng.choice([8.0, 20.5, 0.0]) for _ in range(4)]
        return {
            "means": [15.0, 14.0, 50.0, 9.5],
            "stds": stds,
            "layers": layers,
            **vocabularies,
        }

    shared_model = generate_model([4, 3, 4])
    runs = [
        ("v1", "230101_000000", 0, generate_model([])),
        ("v1", VERSIONS[1], None, generate_model([5])),
        ("v1", VERSIONS[2], 5, generate_model([4, 4, 4])),
        ("v1", VERSIONS[3], 1, shared_model),
        ("v1", VERSIONS[3], None, shared_model),
        ("v2", VERSIONS[2], 5, generate_model([6, 2])),
        ("v2", VERSIONS[4], None, generate_model([3, 3, 3])),
        ("café a/b=c", VERSIONS[0], None, generate_model([2])),
        ("", "230101_000000", None, generate_model([2])),
    ]
    return [
        model
        | {
            "model_id": (index * 4) % 9,
            "code_version": code_version,
            "data_version": data_version,
            "trial_id": 2,
        }
        | {"model_version": f"240701_00000{index}"}
        | {
            "deployed_at": (
                None if deploy_day is None else START_TIME + timedelta(days=deploy_day)
            )
        }
        for index, (code_version, data_version, deploy_day, model) in enumerate(runs)
    ]


def _generate_feature_rules():
    rules = {
        "datetime": {"value_type": "STRING", "min_fraction": 1.0, "domain_values": []},
        "season": {
            "value_type": "STRING",
            "domain_values": ["winter", "fall", "fall", "7"],
        },
        "weather": {
            "value_type": "STRING",
            "domain_values": ["clear", 'a,"b"'],
            "max_len": 3,
        },
        "temp": {
            "value_type": "FLOAT",
            "min_fraction": 0.98,
            "domain_min": -4.5,
            "domain_max": 30.0,
        },
        "atemp": {"value_type": "FLOAT", "domain_max": 25.0, "not_in_environment": []},
        "humidity": {
            "value_type": "INT",
            "min_len": 1,
            "domain_min": -0.5,
            "domain_max": 99.9,
        },
        "windspeed": {
            "value_type": "STRING",
            "domain_min": 1.0,
            "drift_threshold": 0.2,
        },
        "casual": {"value_type": "INT", "not_in_environment": ["TRAINING", "SERVING"]},
        "count": {
            "value_type": "INT",
            "domain_min": 0.0,
            "not_in_environment": ["SERVING"],
        },
        "Temp": {"value_type": "INT", "min_fraction": 0.5, "domain_values": ["1"]},
    }
    return [{"feature": feature, **rule} for feature, rule in rules.items()]


def _generate_csv_lines():
    header = ",".join(RENTALS.columns)
    valid_line = "2024-01-01 00:00:00,fall,clear,weekend,1.5,2,30,4e1,+5,-6,007"
    edge_case_lines = [
        valid_line,
        valid_line,
        "",
        "," * 10,
        ",".join(['""'] * 11),
        valid_line + ",",
        valid_line[:30],
        valid_line.replace("clear", '"a,""b"""'),
        valid_line.replace("clear", 'cl"ear'),
        valid_line.replace("clear", '"clear" '),
        valid_line.replace("clear", '"clear'),
        valid_line.replace("clear", '"' + 'x,""' * 5000 + '"'),
        valid_line.replace("clear", " \U0001f327  "),
        valid_line.replace("1.5", '"-9.5"'),
    ]
    invalid_numbers = [".5", "1.", " 1", "1\r", "NaN", "1d", "0x1", "١", "1e", "1,5"]
    files = [
        [header, *edge_case_lines],
        [
            header,
            header,
            *(valid_line.replace("1.5", f'"{text}"') for text in invalid_numbers),
        ],
        [
            header.replace("temp,", '"temp",', 1),
            valid_line.replace(",30,", "," + "9" * 19 + ","),
        ],
        [header],
        [header + '"', valid_line],
        [None, valid_line],
        ["", "", "x"],
        ["temp,Temp,temp,,season,count", "1,,x,,7,-1", "99,,y,,7,3", "2,2,z,,7,"],
        ["season,weather,humidity", "clear,fall,", "fall,clear,"],
    ]
    return [
        {
            "file_id": 3 * file_index + env_index,
            "line_no": line_no,
            "environment": envs[line_no > 1],
            "line": line,
        }
        for file_index, lines in enumerate(files)
        for env_index, envs in enumerate(
            [["TRAINING"] * 2, ["SERVING"] * 2, ["SERVING", "TRAINING"]]
        )
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]


def _generate_storage_objects():
    suffixes = [
        "model_analysis/{}/eval_result/eval_config.json",
        "model_analysis/{}/eval_saved_model/saved_model.pb",
        "model_analysis/{}/eval_saved_model/saved_model.pb\n",
        "model_analysis/{}/eval_result/eval_config_json",
        "model_analysis/{}/x/eval_result/eval_config.json",
        "model_training/{}/1/export/exporter/9/saved_model.pb",
        "model_training/{}/1/export/exporter/10/saved_model.pb",
        "model_training/{}/01/export/exporter/5/saved_model.pb",
        "model_training/{}/1/export/exporter/temp-99/saved_model.pb",
    ]
    versions = [*VERSIONS[:2], "999999_999999", "2401011_120000", "24010١_120000"]
    paths = [
        f"{code_version}/run/{data_version}/{suffix.format(model_version)}"
        for code_version in ["v1", "V1 ", "two\nlines", "", "a/b"]
        for data_version in versions
        for model_version in versions
        for suffix in suffixes
    ]
    return [
        {"object_path": path, "written_at": START_TIME}
        for n, path in enumerate(paths)
        if n % 4
    ]


def _generate_line_items(rng):
    source_columns = [
        "station_id",
        "casual",
        "registered",
        "humidity",
        "temp",
        "atemp",
        "windspeed",
    ]
    column_names = [column.split()[0] for column in _LINEITEM_SCHEMA.split(",")]
    rows = []
    for _ in range(80):
        record = _generate_hourly_record(rng)
        ship_date = rng.choice(
            [None, START_TIME, START_TIME + timedelta(microseconds=1)]
        )
        values = [
            *map(record.get, source_columns),
            None,
            record["season"],
            record["weather"],
            ship_date,
        ]
        rows.append(dict(zip(column_names, values)))
    return rows
