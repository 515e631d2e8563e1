import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabflow.execution import MAX_GROUP_ROWS
from tabflow.operators.drift import category_distance
from tabflow.operators.profile import profile, value_counts
from tabflow.operators.schema import feature_report, infer_schema, override_schema
from tabflow.operators.validation import Validator
from tabflow.plans.baselines import get_active_baseline
from tabflow.plans.reports import validation_report
from tabflow.plans.transform import load_transform, transform
from tabflow.plans.validation import AnomalyError, validate, validate_uploads
from tabflow.sources.csv_files import write_splits
from tests.shops import (
    FEBRUARY,
    JANUARY,
    MARCH,
    SHOP_FEATURE_SPEC,
    generate_shop_rows,
    shops,
)
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    frame,
    get_physical_plan,
    session_settings,
)

LINES_SCHEMA = "file_id bigint, line_no bigint, environment string, line string"


@pytest.fixture(scope="module")
def clean(spark):
    columns = [
        "id AS size",
        "IF(id < 5, 'a', 'b') AS kind",
        "array(id, 1) AS pair",
        "id / 2 AS label",
    ]
    return spark.range(10).selectExpr(*columns)


@pytest.fixture(scope="module")
def schema(spark, clean):
    inferred_schema = infer_schema(profile(clean), ["label"], {"kind": 0.15})
    return override_schema(
        inferred_schema,
        frame(spark, "feature string, domain_max double", [("size", 9.0)]),
    )


@pytest.mark.parametrize(
    ("changes", "environment", "expected"),
    [
        (["*"], "TRAINING", []),
        (["* EXCEPT (label)"], "SERVING", []),
        (["* EXCEPT (label)", "size AS label"], "TRAINING", []),
        (["* EXCEPT (label)"], "TRAINING", [("label", "missing_column")]),
        (["*"], "SERVING", [("label", "not_in_environment")]),
        (["*", "1 AS extra"], "TRAINING", [("extra", "unexpected_column")]),
        (["* EXCEPT (size)", "size / 1 AS size"], "TRAINING", [("size", "wrong_type")]),
        (
            ["* EXCEPT (size)", "nullif(size, 3) AS size"],
            "TRAINING",
            [("size", "missing_values")],
        ),
        (
            ["* EXCEPT (size)", "size + 1 AS size"],
            "TRAINING",
            [("size", "out_of_range")],
        ),
        (
            ["* EXCEPT (pair)", "array_distinct(pair) AS pair"],
            "TRAINING",
            [("pair", "wrong_length")],
        ),
        (
            ["* EXCEPT (kind)", "IF(size = 0, 'A', kind) AS kind"],
            "TRAINING",
            [("kind", "unexpected_values")],
        ),
        (
            ["* EXCEPT (kind)", "IF(size < 3, 'a', 'b') AS kind"],
            "TRAINING",
            [("kind", "drift")],
        ),
    ],
)
def test_each_violation_produces_one_anomaly(
    clean, schema, changes, environment, expected
):
    observed_profile = profile(clean.selectExpr(*changes))
    anomalies = (
        Validator(schema)
        .anomalies(observed_profile, [environment], profile(clean).values)
        .collect()
    )
    assert [(row.feature, row.code) for row in anomalies] == expected
    assert all(
        row.short_description and "null" not in row.description for row in anomalies
    )


def test_feature_report_shows_unbounded_ranges(schema):
    report_df = feature_report(
        schema.filter("feature IN ('size', 'pair')").replace(2, None, "max_len")
    )
    expected = [("'size'", "single", "(-inf,9]"), ("'pair'", "[2,inf)", "-")]
    assert_same_rows(report_df.select("feature_name", "valency", "domain"), expected)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(*[st.lists(st.sampled_from(["a", "b", "c", ""]), min_size=1, max_size=30)] * 2)
def test_category_distance_is_symmetric_l_infinity(spark, left, right):
    frequency_diffs = [
        abs(left.count(v) / len(left) - right.count(v) / len(right))
        for v in left + right
    ]
    counts = [
        value_counts(frame(spark, "x string", zip([*sample, None])), ["x"])
        for sample in (left, right)
    ]
    for count_pair in (counts, counts[::-1]):
        assert category_distance(*count_pair).first().distance == pytest.approx(
            max(frequency_diffs), abs=1e-9
        )


def test_first_data_version_is_frozen_as_baseline_for_later_versions(
    spark, store, tmp_path
):
    assert validate(
        store, shops(spark), "v1", SHOP_FEATURE_SPEC, fail_on_anomalies=True
    ).isEmpty()
    assert store.anomalies.exists("v1", JANUARY)
    saved_rules = {row.feature: row for row in store.profiles.schemas.read().collect()}
    assert sorted(saved_rules) == sorted(SHOP_FEATURE_SPEC.columns)
    assert {name for name, rule in saved_rules.items() if rule.not_in_environment} == {
        "refunds",
        "sales",
    }
    mtimes_before = get_file_mtimes(store.root)

    drifted_df = shops(
        spark, generate_shop_rows(regions=("north", "south", "west", "east"))
    ).drop("refunds")
    write_splits(drifted_df.drop("data_version"), str(tmp_path / "csv"))
    with pytest.raises(AnomalyError, match="3 anomalies"):
        validate(
            store,
            str(tmp_path / "csv"),
            "v1",
            SHOP_FEATURE_SPEC,
            FEBRUARY,
            fail_on_anomalies=True,
        )
    assert_same_rows(
        store.anomalies.read().select(
            "baseline_version", "feature", "code", "observed"
        ),
        [
            (JANUARY, "refunds", "missing_column", None),
            (JANUARY, "region", "unexpected_values", 0.25),
            (JANUARY, "region", "drift", 0.25),
        ],
    )

    missing_features_df = validation_report(store, "v1", FEBRUARY)["statistics"].filter(
        "new_missing_share IS NULL"
    )
    assert_same_rows(
        missing_features_df.select("feature", "base_mean"), [("refunds", 1.5)]
    )

    assert validate(store, shops(spark), "v1", SHOP_FEATURE_SPEC, FEBRUARY).isEmpty()
    assert mtimes_before.items() <= get_file_mtimes(store.root).items()
    assert (get_active_baseline(store, "v1"), get_active_baseline(store, "v2")) == (
        JANUARY,
        None,
    )


def test_unsplit_csv_file_is_fully_validated_and_reported(store, tmp_path):
    (tmp_path / "shops.csv").write_text(
        "region,staff\n" + "".join(f"it's,{n * n}\n" for n in range(11))
    )
    rules_df = frame(
        store.spark, "feature string, domain_max double", [("staff", 99.0)]
    )
    anomalies_df = validate(
        store, str(tmp_path / "shops.csv"), "v1", SHOP_FEATURE_SPEC, JANUARY, rules_df
    )
    assert_same_rows(
        anomalies_df.select("feature", "code", "observed"),
        [("staff", "out_of_range", 100.0)],
    )
    assert_same_rows(
        store.profiles.distributions.read(position=5).select(
            "kind", "low", "high", "value_count"
        ),
        [("histogram", 50.0, 60.0, 0), ("decile", 25.0, 36.0, 1)],
    )
    report = validation_report(store, "v1", JANUARY)
    assert_same_rows(report["domains"], [("'region'", "'it\\'s'")])
    statistics_df = report["statistics"].select(
        "feature", "base_mean", "mean_change", "new_unique"
    )
    assert_same_rows(
        statistics_df, [("region", None, None, 1), ("staff", 35.0, 0.0, None)]
    )


def test_missing_numeric_value_in_test_split_does_not_affect_schema_or_fit(
    store, tmp_path
):
    header = "day,region,unit price,staff,refunds,sales\n"
    (tmp_path / "train.csv").write_text(f"{header}1,007,1.0,1,0,5\n2,007,3.0,1,0,6\n")
    (tmp_path / "test.csv").write_text(f"{header}3,007,n/a,1,0,7\n")
    validate(store, str(tmp_path), "v1", SHOP_FEATURE_SPEC, JANUARY, report=False)
    assert store.frozen.schemas.read(feature="unit price").first().value_type == "FLOAT"
    examples_df = transform(
        store, str(tmp_path), "v1", SHOP_FEATURE_SPEC, JANUARY
    ).select("day", "region", "unit price")
    assert_same_rows(
        examples_df, [("1", "007", -1.0), ("2", "007", 1.0), ("3", "007", None)]
    )
    assert load_transform(store, "v1", [JANUARY]).moments[(JANUARY,)]["unit price"] == (
        2.0,
        1.0,
    )

    (tmp_path / "train.csv").write_text(f"{header}1,north,cheap,1,0,5\n")
    with pytest.raises(TypeError, match="unit price.* hold text"):
        transform(store, str(tmp_path), "v1", SHOP_FEATURE_SPEC, FEBRUARY)


def test_all_null_column_produces_same_anomalies_for_csv_and_table(
    spark, store, tmp_path
):
    validate(store, shops(spark), "v1", SHOP_FEATURE_SPEC, report=False)
    null_staff_df = shops(spark).selectExpr(
        "* EXCEPT (staff, data_version)", "bigint(NULL) AS staff"
    )
    write_splits(null_staff_df, str(tmp_path / "csv"))
    for source in (null_staff_df, str(tmp_path / "csv")):
        anomalies_df = validate(
            store, source, "v1", SHOP_FEATURE_SPEC, FEBRUARY, report=False
        )
        assert_same_rows(
            anomalies_df.select("feature", "code"), [("staff", "missing_values")]
        )


def test_rerun_without_train_rows_clears_stale_outputs(spark, store):
    df = shops(
        spark,
        generate_shop_rows()
        + generate_shop_rows(data_version=FEBRUARY, regions=["east"]),
    )
    validate(store, df, "v1", SHOP_FEATURE_SPEC)
    tables = [*vars(store.profiles).values(), store.anomalies, *store.reports.values()]
    assert not any(table.read(data_version=FEBRUARY).isEmpty() for table in tables)

    assert validate(
        store,
        df.filter(f"data_version = '{FEBRUARY}' AND split = 'val'"),
        "v1",
        SHOP_FEATURE_SPEC,
    ).isEmpty()
    assert all(table.read(data_version=FEBRUARY).isEmpty() for table in tables)
    assert store.reports["schema"].read().count() == len(SHOP_FEATURE_SPEC.columns)


def test_serving_validation_uses_baseline_and_writes_only_serving_anomalies(
    spark, store
):
    serving_df = shops(spark, generate_shop_rows(regions=["north", "east"])).drop(
        "refunds", "sales", "staff"
    )
    assert validate(
        store, serving_df, "v1", SHOP_FEATURE_SPEC, MARCH, environment="SERVING"
    ).isEmpty()
    assert get_active_baseline(store, "v1") is None

    validate(store, shops(spark), "v1", SHOP_FEATURE_SPEC, report=False)
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(store.root).items()
        if "serving_anomalies" not in path.parts
    }
    anomalies_df = validate(
        store, serving_df, "v1", SHOP_FEATURE_SPEC, JANUARY, environment="SERVING"
    )
    expected = [
        ("staff", "missing_column", None),
        ("region", "unexpected_values", 0.5),
        ("region", "skew", 0.5),
    ]
    assert_same_rows(anomalies_df.select("feature", "code", "observed"), expected)

    validate(
        store,
        shops(spark).drop("refunds", "sales"),
        "v1",
        SHOP_FEATURE_SPEC,
        JANUARY,
        environment="SERVING",
    )
    assert store.serving_anomalies.read().isEmpty()
    assert mtimes_before.items() <= get_file_mtimes(store.root).items()


def test_high_cardinality_plan_broadcasts_totals_and_returns_same_distances(spark):
    baseline_df = value_counts(
        spark.range(400).selectExpr("nullif(string(int(sqrt(id))), '3') AS x"), ["x"]
    )
    df = spark.range(90).selectExpr(
        "id % 9 AS g", "IF(g = 0, NULL, string(id * id % (g * 3))) AS x"
    )
    counts_df = value_counts(df, ["x"], ["g"])
    with session_settings(
        spark, {MAX_GROUP_ROWS: "50", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        distances_df = category_distance(counts_df, baseline_df, ["g"])
        assert "BroadcastHashJoin" in get_physical_plan(distances_df)
    assert_same_rows(distances_df, category_distance(counts_df, baseline_df, ["g"]))


def test_upload_validation_saves_empty_report_and_raises_only_when_requested(
    spark, tmp_path
):
    rules_df = frame(spark, "feature string, value_type string", [("size", "INT")])

    def build_upload(value):
        return frame(
            spark, LINES_SCHEMA, [(1, 1, "TRAINING", "size"), (1, 2, "TRAINING", value)]
        )

    assert validate_uploads(build_upload("big"), rules_df, str(tmp_path)).count() == 1
    with pytest.raises(AnomalyError, match="STRING, but the schema declares INT"):
        validate_uploads(
            build_upload("big"), rules_df, str(tmp_path), fail_on_anomalies=True
        )
    assert validate_uploads(
        build_upload("1"), rules_df, str(tmp_path), fail_on_anomalies=True
    ).isEmpty()
    assert get_file_mtimes(tmp_path)
