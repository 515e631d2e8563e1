import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.functions.network import InputEncoder
from tabflow.operators import blocks
from tabflow.operators.evaluation import filter_labelled, regression_metrics
from tabflow.operators.feed import ordered_batches, shard_count, shuffled_batches
from tabflow.operators.scoring import with_error
from tabflow.operators.training import Trainer, TrainSettings, Trial
from tabflow.operators.tuning import TuningConfig
from tabflow.plans.training import fine_tune_model, train
from tabflow.plans.transform import load_transform, transform
from tabflow.queries import training
from tabflow.queries.rentals import RENTALS, examples, saved_bundles
from tabflow.sources.models import load_last_deployed, load_models, to_bundles
from tests.shops import (
    FAST_TUNING,
    FEBRUARY,
    JANUARY,
    SHOP_FEATURE_SPEC,
    generate_invalid_rows,
    generate_shop_rows,
    shops,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def rows(spark):
    return shops(spark, generate_shop_rows(1500) + generate_invalid_rows())


@pytest.mark.parametrize(
    ("optimizer", "learning_rate"), [("adam", 0.01), ("adagrad", 0.1)]
)
def test_exported_model_is_accurate_on_raw_and_transformed_rows(
    store, rows, optimizer, learning_rate
):
    transformed_df = transform(store, rows, "v1", SHOP_FEATURE_SPEC)
    settings = TrainSettings(
        num_epochs=4, learning_rate=learning_rate, optimizer=optimizer
    )
    run = train(store, "v1", [JANUARY], TuningConfig(settings))
    regressor = run.best_models()[0].regressor

    scored_raw_df = with_error(rows, regressor, "sales")
    scored_transformed_df = with_error(
        transformed_df, regressor, "sales", transformed=True
    )
    assert_same_rows(
        scored_raw_df.select("id", "prediction"),
        scored_transformed_df.select("id", "prediction"),
    )

    metrics = {
        row.split: row
        for row in regression_metrics(scored_raw_df, "sales", ["split"]).collect()
    }
    recorded_df = run.curves().where("epoch = 4").select("val_rows", "rmse", "mae")
    assert_same_rows(
        recorded_df,
        [(metrics["val"].example_count, metrics["val"].rmse, metrics["val"].mae)],
    )
    assert metrics["test"].rmse < 0.25 * run.facts[JANUARY].constant_rmse


def test_val_and_test_rows_do_not_leak_into_training(store, rows):
    states = []
    for code_version, source_df in (
        ("all", rows),
        ("train only", rows.where("split = 'train'")),
    ):
        transform(store, source_df, code_version, SHOP_FEATURE_SPEC)
        states.append(
            train(store, code_version, [JANUARY], FAST_TUNING).trials[0].state
        )
    assert states[0] == pytest.approx(states[1], abs=1e-4)


def test_resumed_run_matches_uninterrupted_run(store, rows):
    transform(store, rows, "v1", SHOP_FEATURE_SPEC)
    uninterrupted_run = train(store, "v1", [JANUARY], FAST_TUNING, "straight")
    train(store, "v1", [JANUARY], FAST_TUNING, "paused", last_epoch=2)
    assert not store.exports.exists("v1", JANUARY, "paused")

    resumed_run = train(store, "v1", [JANUARY], FAST_TUNING, "paused")
    assert_same_rows(
        resumed_run.curves().select("epoch", "attempt"), [(1.0, 1), (2.0, 1), (3.0, 2)]
    )
    assert (
        resumed_run.trials[0].state.tolist()
        == uninterrupted_run.trials[0].state.tolist()
    )
    with pytest.raises(ValueError, match="was begun with"):
        train(
            store,
            "v1",
            [JANUARY],
            TuningConfig(replace(FAST_TUNING.settings, batch_size=5)),
            "paused",
        )


def test_cache_eviction_does_not_affect_training(spark, store, rows):
    transformed_df = transform(store, rows, "v1", SHOP_FEATURE_SPEC)
    encoders = {JANUARY: load_transform(store, "v1", [JANUARY]).encoders()[(JANUARY,)]}
    trials = [Trial(JANUARY, 1, FAST_TUNING.settings) for _ in range(2)]
    for trial, on_checkpoint in zip(
        trials, [None, lambda _: spark.catalog.clearCache()]
    ):
        trainer = Trainer(transformed_df, encoders, "sales", "id")
        with trainer.cached():
            trainer.train([trial], save=on_checkpoint)
    assert trials[0].state.tolist() == trials[1].state.tolist()


def test_distributed_averaging_across_shards_and_blocks(
    spark, store, large_data_plans, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1500)
    transform(
        store,
        shops(spark, generate_shop_rows(30_000)).drop("id"),
        "v1",
        SHOP_FEATURE_SPEC,
    )
    run = train(store, "v1", [JANUARY], FAST_TUNING)
    assert shard_count(run.facts[JANUARY].train_rows) == 4
    assert run.trials[0].curve[-1].rmse < 0.25 * run.facts[JANUARY].constant_rmse


@pytest.mark.parametrize(("shards", "averagings"), [(1, 1), (3, 2)])
def test_each_model_replica_trains_on_all_blocks_of_its_shard(
    spark, store, monkeypatch, shards, averagings
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 320)
    transform(store, shops(spark, generate_shop_rows(8000)), "v1", SHOP_FEATURE_SPEC)
    run = train(
        store,
        "v1",
        [JANUARY],
        replace(FAST_TUNING, shards=shards, averagings_per_epoch=averagings),
    )
    (trial,), epochs = run.trials, FAST_TUNING.settings.num_epochs
    assert trial.steps == pytest.approx(4800 / shards / 16 * epochs, rel=0.02)
    assert len(trial.curve) == averagings * epochs


@pytest.mark.parametrize(
    ("ids", "averagings", "stack_numbers"),
    [("id", 1, 1 << 20), ("IF(id % 3 = 0, NULL, id)", 2, 1 << 20), ("id", 1, 8000)],
    ids=["even shards", "one long shard", "lanes take turns"],
)
def test_training_result_is_independent_of_shards_per_task(
    spark, store, monkeypatch, ids, averagings, stack_numbers
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 220)
    monkeypatch.setattr("tabflow.operators.training._STRETCH_ROWS", 50)
    monkeypatch.setattr("tabflow.operators.training._STACK_NUMBERS", stack_numbers)
    transformed_df = transform(
        store, shops(spark, generate_shop_rows(8000)), "v1", SHOP_FEATURE_SPEC
    ).withColumn("id", F.expr(ids))
    encoders = {JANUARY: load_transform(store, "v1", [JANUARY]).encoders()[(JANUARY,)]}

    def train_with_parallelism(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        trainer = Trainer(
            transformed_df, encoders, "sales", "id", averagings, shards=11
        )
        trial = Trial(
            JANUARY, 1, replace(FAST_TUNING.settings, num_epochs=2 // averagings)
        )
        with trainer.cached():
            trainer.train([trial])
        return trainer._train._partitions, trial.state

    (max_partitions, expected), (min_partitions, actual) = train_with_parallelism(
        11
    ), train_with_parallelism(2)
    assert (max_partitions, min_partitions) == (11, 3)
    assert actual == pytest.approx(expected, rel=1e-12)


def test_task_memory_is_bounded_on_large_partition(spark):
    row_count, columns = 2_500_000, list("abcdefg")
    df = spark.range(0, row_count, 1, 1).selectExpr(
        "'all' AS part", "id", *(f"id AS {name}" for name in columns)
    )
    encoded = blocks.EncodedBlocks(
        df, "part", {"all": InputEncoder(dict.fromkeys(columns, (0.0, 1.0)), {})}, "id"
    )

    def measure_peak_memory(_, block_iter):
        tracemalloc.start()
        rows_read = rows_matched = 0
        for block in block_iter:
            rows_matched += (
                (block == np.arange(rows_read, rows_read + len(block))[:, None])
                .all(axis=1)
                .sum()
            )
            rows_read += len(block)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        yield 0, np.array([rows_read, rows_matched, peak_bytes], float)

    rows_read, rows_matched, peak_bytes = encoded.sum(measure_peak_memory, 3)[0]
    assert rows_read == rows_matched == row_count
    assert peak_bytes < 48 << 20


def test_data_versions_in_same_run_train_independently(spark, store):
    transform(
        store,
        shops(
            spark, generate_shop_rows() + generate_shop_rows(300, FEBRUARY, ["east"])
        ),
        "v1",
        SHOP_FEATURE_SPEC,
    )
    combined_run = train(store, "v1", [JANUARY, FEBRUARY], FAST_TUNING, "together")
    (standalone_trial,) = train(store, "v1", [FEBRUARY], FAST_TUNING, "alone").trials
    (combined_trial,) = [
        trial for trial in combined_run.trials if trial.data_version == FEBRUARY
    ]
    assert combined_trial.state.tolist() == standalone_trial.state.tolist()


def test_rental_regressor_beats_mean_baseline(spark, medium_dir):
    labelled_pdf = filter_labelled(examples(spark, medium_dir), "count").toPandas()
    val_pdf = labelled_pdf[labelled_pdf.split == "val"]
    mean = labelled_pdf[labelled_pdf.split == "train"]["count"].mean()
    scored_pdf = training.train_regressor(spark, medium_dir).toPandas()
    assert dict(zip(scored_pdf.example_id, scored_pdf.label)) == dict(
        zip(val_pdf.example_id, val_pdf["count"])
    )
    assert rmse(scored_pdf.prediction - scored_pdf.label) < 0.6 * rmse(
        val_pdf["count"] - mean
    )


def test_rental_learning_curve_improves_across_restart(spark, medium_dir):
    curve = sorted(training.learning_curve(spark, medium_dir).collect())
    assert [(row.epoch, row.attempt) for row in curve] == [
        (n, 1 if n <= 4 else 2) for n in range(1, 11)
    ]
    assert all(row.mae <= row.rmse for row in curve)
    assert curve[-1].rmse < min(curve[0].rmse, 0.6 * curve[-1].constant_rmse)


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def run_reference_fine_tuning(rows, regressor):
    """Run ten full-batch Adam steps using a single-process reference implementation."""
    encoder = regressor.encoder

    def encode_split(split):
        split_rows = [
            row for row in rows if row.split == split and row["count"] is not None
        ]
        inputs = [
            [
                (
                    (row[name] - mean) / (std or 1)
                    if row[name] is not None and np.isfinite(row[name])
                    else 0
                )
                for name, (mean, std) in encoder.moments.items()
            ]
            + [
                row[name] == value
                for name, values in encoder.vocabularies.items()
                for value in values
            ]
            for row in split_rows
        ]
        return np.array(inputs, float), np.array(
            [[row["count"]] for row in split_rows], float
        )

    def forward(inputs):
        activations = [inputs]
        for weights, bias in zip(parameters[:-2:2], parameters[1:-2:2]):
            activations.append(np.maximum(activations[-1] @ weights + bias, 0))
        return activations, activations[-1] @ parameters[-2] + parameters[-1]

    (inputs, labels), (val_inputs, val_labels) = encode_split("train"), encode_split(
        "val"
    )
    parameters = [param.copy() for layer in regressor.layers for param in layer]
    m = [0] * len(parameters)
    v = [0] * len(parameters)
    for step in range(11):
        activations, output = forward(inputs)
        yield step, rmse(output - labels), rmse(forward(val_inputs)[1] - val_labels)
        grad_output = 2 * (output - labels) / len(labels)
        gradients = []
        for activation, weights in reversed(list(zip(activations, parameters[::2]))):
            gradients = [
                activation.T @ grad_output,
                grad_output.sum(axis=0),
                *gradients,
            ]
            grad_output = grad_output @ weights.T * (activation > 0)
        for i, gradient in enumerate(gradients):
            m[i], v[i] = 0.9 * m[i] + 0.1 * gradient, 0.999 * v[i] + 0.001 * gradient**2
            m_hat = m[i] / (1 - 0.9 ** (step + 1))
            v_hat = v[i] / (1 - 0.999 ** (step + 1))
            parameters[i] -= 0.001 * m_hat / (np.sqrt(v_hat) + 1e-7)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_full_batch_steps_match_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    model = load_last_deployed(saved_bundles(spark, data_dir))
    expected = run_reference_fine_tuning(
        examples(spark, data_dir).collect(), model.regressor
    )
    assert_same_rows(training.train_from_saved_weights(spark, data_dir), expected)


def test_fine_tuning_ignores_partitioning_and_preserves_original_model(
    spark, store, awkward_dir, large_data_plans
):
    examples_df = examples(spark, awkward_dir)
    model = load_last_deployed(saved_bundles(spark, awkward_dir))
    store.exports.replace(to_bundles(spark, [model]))
    tuned_model, curve = fine_tune_model(
        store, examples_df.repartition(5), model, RENTALS.label
    )
    expected = run_reference_fine_tuning(examples_df.collect(), model.regressor)
    assert_same_rows([vars(step).values() for step in curve], expected)

    def get_output_biases(models):
        return [(m.model_version, m.regressor.layers[-1][1][0]) for m in models]

    assert get_output_biases(load_models(store.exports.read())) == get_output_biases(
        [model, tuned_model]
    )
    assert len(set(dict(get_output_biases([model, tuned_model])).values())) == 2


def test_fine_tuning_without_train_rows_or_model(spark, store, awkward_dir, barren_dir):
    model = load_last_deployed(saved_bundles(spark, awkward_dir))
    _, curve = fine_tune_model(
        store, examples(spark, barren_dir), model, RENTALS.label, steps=2
    )
    assert [(step.train_rmse, step.val_rmse) for step in curve] == [
        (None, curve[0].val_rmse)
    ] * 3
    assert training.train_from_saved_weights(spark, barren_dir).isEmpty()


def test_each_epoch_reshuffles_all_rows_into_contiguous_batches(spark, medium_dir):
    train_ids = sorted(
        row.example_id
        for row in examples(spark, medium_dir).where("split = 'train'").collect()
    )
    batches = defaultdict(list)
    positions = defaultdict(list)
    for epoch, example_id, shard, batch_no, slot in training.training_batches(
        spark, medium_dir
    ).collect():
        batches[epoch, shard, batch_no].append(example_id)
        positions[epoch, shard].append((batch_no, slot))
    assert all(
        sorted(slots) == [divmod(n, 16) for n in range(len(slots))]
        for slots in positions.values()
    )

    pairs_by_epoch = []
    for epoch in range(1, 11):
        epoch_batches = [
            sorted(batch) for key, batch in batches.items() if key[0] == epoch
        ]
        assert (
            sorted(example_id for batch in epoch_batches for example_id in batch)
            == train_ids
        )
        pairs_by_epoch.append(
            {pair for batch in epoch_batches for pair in combinations(batch, 2)}
        )
        assert len(pairs_by_epoch[-1] & set(pairwise(train_ids))) < 0.01 * len(
            train_ids
        )
    assert all(
        len(previous & current) < 0.01 * len(previous)
        for previous, current in pairwise(pairs_by_epoch)
    )


def test_shuffled_batches_depend_on_seed_but_not_partitioning(spark):
    def build_batches(num_partitions, seed):
        return shuffled_batches(
            spark.range(0, 9000, 1, num_partitions), "id", 8, 2, seed
        )

    df = build_batches(3, 1)
    assert (
        Counter(df.collect())
        == Counter(build_batches(7, 1).collect())
        != Counter(build_batches(3, 2).collect())
    )
    assert "ReusedExchange" in get_physical_plan(df)


def test_evaluation_batches_preserve_order(spark):
    batches_df = ordered_batches(spark.range(0, 70, 10).repartition(3), ["id"], 3)
    assert_same_rows(
        batches_df, [(10 * position, *divmod(position, 3)) for position in range(7)]
    )
