import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tabflow.operators import preprocessing
from tabflow.operators.evaluation import regression_metrics
from tabflow.operators.transform import FittedTransform, fit_moments, standardize
from tabflow.operators.vocabulary import (
    collect_vocabularies,
    fit_vocabulary,
    with_indexes,
    with_indicators,
)
from tabflow.plans.transform import load_transform, read_examples, transform
from tabflow.plans.validation import validate
from tabflow.sources.csv_files import write_splits
from tests.shops import (
    FEBRUARY,
    JANUARY,
    SHOP_FEATURE_SPEC,
    generate_invalid_rows,
    generate_shop_rows,
    shops,
)
from tests.support import (
    NAN,
    assert_same_rows,
    get_file_mtimes,
    frame,
    get_physical_plan,
)


def test_z_scores_use_population_stddev(spark):
    df = frame(
        spark, "x int, constant double", [(1, 5.0), (2, 5.0), (3, NAN), (4, None)]
    )
    scaled_df = standardize(df, df.columns, fit_moments(df, df.columns))
    expected = [(-1.341641, 0.0), (-0.447214, 0.0), (0.447214, None), (1.341641, None)]
    assert_same_rows(scaled_df, expected, tolerance=1e-6)


def test_single_group_moments_avoid_join_and_apply_only_to_that_group(spark):
    df = frame(spark, "g string, x int", [("a", 1), ("a", 3), ("b", 1)])
    scaled_df = standardize(
        df, ["x"], fit_moments(df.filter("g = 'a'"), ["x"], ["g"]), ["g"]
    )
    assert "Join" not in get_physical_plan(scaled_df)
    assert_same_rows(scaled_df, [("a", -1.0), ("a", 1.0), ("b", None)])


def test_out_of_vocabulary_values_get_sentinel_index_and_zero_vector(spark):
    vocabulary = fit_vocabulary(frame(spark, "x string", zip("abcc")), ["x"])
    values = collect_vocabularies(vocabulary)[()]["x"]
    indexed_df = with_indexes(
        frame(spark, "x string", zip(["b", "zz", None])), vocabulary, {"x": "index"}
    )
    assert values == ["c", "a", "b"]
    expected = [(2, [0, 0, 1]), (-1, [0, 0, 0]), (-1, [0, 0, 0])]
    assert_same_rows(
        with_indicators(indexed_df, vocabulary, {"x": "hot"}).select("index", "hot"),
        expected,
    )


def test_one_hot_encoding_supports_vocabulary_too_large_to_collect(spark):
    vocabulary = fit_vocabulary(
        spark.range(100_000, 200_001).selectExpr("string(id) AS x"), ["x"]
    )
    encoded_df = with_indicators(
        frame(spark, "x string", zip(["100007", "new"])), vocabulary, {"x": "hot"}
    )
    assert_same_rows(
        encoded_df.selectExpr("size(hot)", "array_position(hot, 1)"),
        [(100_001, 8), (100_001, 0)],
    )


def test_saved_transform_round_trips_and_matches_model_encoder(spark, tmp_path):
    df = shops(spark, generate_shop_rows(50) + generate_invalid_rows())
    fitted = FittedTransform.fit(df.filter("split = 'train'"), SHOP_FEATURE_SPEC)
    fitted.save(str(tmp_path))
    loaded = FittedTransform.load(spark, str(tmp_path))

    assert (loaded.spec, loaded.raw_schema) == (SHOP_FEATURE_SPEC, fitted.raw_schema)
    assert loaded.encoders() == fitted.encoders()
    encoder = loaded.encoders()[()]
    features_df = df.select(*SHOP_FEATURE_SPEC.features)
    ((_, inputs),) = encoder.dense(
        encoder.compact(features_df.toArrow().combine_chunks().to_batches()[0])
    )
    assert [
        row.features for row in loaded.assemble(features_df).collect()
    ] == inputs.tolist()


def test_transform_and_metrics_work_with_mllib_model(spark):
    df = shops(spark).withColumn("sales", F.expr("3 * `unit price` + staff"))
    assembler = VectorAssembler(
        inputCols=list(SHOP_FEATURE_SPEC.numeric), outputCol="features"
    )
    stages = [
        FittedTransform.fit(df, SHOP_FEATURE_SPEC),
        assembler,
        LinearRegression(labelCol="sales"),
    ]
    scored_df = Pipeline(stages=stages).fit(df).transform(df)
    assert regression_metrics(scored_df, "sales").first().rmse == pytest.approx(
        0, abs=1e-6
    )


def test_transform_is_fitted_only_on_train_split_of_its_data_version(spark, store):
    train_rows = [row for row in generate_shop_rows() if row[2] == "train"]
    other_rows = (
        generate_shop_rows(regions=["east"], data_version=FEBRUARY)
        + generate_invalid_rows()[4:]
    )
    transform(store, shops(spark, train_rows), "alone", SHOP_FEATURE_SPEC)
    transform(
        store, shops(spark, train_rows + other_rows), "together", SHOP_FEATURE_SPEC
    )
    expected, actual = (
        load_transform(store, version, [JANUARY]).encoders()
        for version in ("alone", "together")
    )
    assert expected[(JANUARY,)].vocabularies == actual[(JANUARY,)].vocabularies
    assert_same_rows(
        expected[(JANUARY,)].moments.values(), actual[(JANUARY,)].moments.values()
    )


def test_rerun_overwrites_all_splits_of_its_data_version_only(spark, store):
    transform(
        store,
        shops(spark, generate_shop_rows(50) + generate_shop_rows(50, FEBRUARY)),
        "v1",
        SHOP_FEATURE_SPEC,
    )
    january_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(store.root).items()
        if JANUARY in str(path)
    }
    rerun_df = transform(
        store, shops(spark, generate_shop_rows(3, FEBRUARY)), "v1", SHOP_FEATURE_SPEC
    )
    assert_same_rows(rerun_df.groupBy("split").count(), [("train", 3)])
    assert january_mtimes.items() <= get_file_mtimes(store.root).items()


def test_read_examples_supports_partition_and_column_pruning(spark, store):
    transform(store, shops(spark), "v1", SHOP_FEATURE_SPEC)
    examples_df = read_examples(store, "v1", load_transform(store, "v1", [JANUARY]))
    staff_df = examples_df.filter("split = 'val'").select("staff")
    assert "ReadSchema: struct<staff:double>" in get_physical_plan(staff_df)
    assert all(
        "split=val" in path
        for (path,) in staff_df.select(F.input_file_name()).collect()
    )


def test_csv_splits_are_read_with_data_version_schema(spark, store, tmp_path):
    df = shops(spark, generate_shop_rows(50) + generate_invalid_rows())
    csv_dir = str(tmp_path / "csv")
    write_splits(df.drop("data_version"), csv_dir)
    validate(store, csv_dir, "csv", SHOP_FEATURE_SPEC, JANUARY)
    expected = transform(store, df, "table", SHOP_FEATURE_SPEC)
    # CSV does not distinguish empty strings from nulls.
    assert_same_rows(
        transform(store, csv_dir, "csv", SHOP_FEATURE_SPEC, JANUARY),
        expected.replace("", None),
    )


def test_custom_preprocessing_is_fitted_stage_by_stage_and_only_once(spark):
    schema = "x double, kind string"
    train_df = frame(spark, schema, [(0.0, "a"), (4.0, "b"), (None, "B"), (NAN, None)])
    stages = [
        {"filled": preprocessing.fill_with_mean("x"), "kind": F.lower("kind")},
        {
            "z": preprocessing.z_score("filled"),
            "index": preprocessing.VocabularyIndex(F.col("kind")),
            "share": preprocessing.Analyzer(
                [F.sum("filled")], lambda total: F.col("filled") / total
            ),
        },
    ]
    fitted = preprocessing.fit_preprocessing(train_df, stages)
    result_df = fitted.transform(frame(spark, schema, [(6.0, "A"), (None, "c")]))
    assert_same_rows(
        result_df.select("z", "index", "share"),
        [(4 / 2**0.5, 1, 0.75), (0.0, -1, 0.25)],
    )
