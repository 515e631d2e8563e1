import numpy as np
import pyarrow as pa
import pytest

from tabflow.functions.network import (
    InputEncoder,
    Learner,
    Regressor,
    activations,
    as_layers,
    initial_layers,
    initial_state,
)

WIDTHS = [5, 4, 3, 1]


def test_gradient_matches_finite_differences():
    random = np.random.default_rng(0)
    inputs = random.normal(size=(9, 5))
    labels = random.normal(size=(9, 1))
    learner = Learner(WIDTHS, initial_state(initial_layers(WIDTHS, 1)))
    learner.parameters += random.normal(0, 0.1, learner.parameters.shape)
    learner.backpropagate(inputs, labels, 1 / 9)

    def loss(shift):
        layers = as_layers(learner.parameters + shift, WIDTHS)
        return np.mean((activations(layers, inputs)[-1] - labels) ** 2)

    shifts = 1e-6 * np.eye(learner.parameters.size)
    assert learner.gradient == pytest.approx(
        [(loss(s) - loss(-s)) / 2e-6 for s in shifts], abs=1e-7
    )


@pytest.mark.parametrize("update", [Learner.adam, Learner.adagrad])
def test_a_learner_continues_from_its_state_as_if_it_had_not_stopped(update):
    random = np.random.default_rng(0)
    batches = list(zip(random.normal(size=(4, 8, 5)), random.normal(size=(4, 8, 1))))

    def state_after(state, some):
        learner = Learner(WIDTHS, state)
        for inputs, labels in some:
            learner.backpropagate(inputs, labels, 1 / 8)
            update(learner, 0.01)
        return learner.state

    start = initial_state(initial_layers(WIDTHS, 1))
    assert (
        state_after(start, batches).tolist()
        == state_after(state_after(start, batches[:2]), batches[2:]).tolist()
    )


@pytest.mark.parametrize("update", [Learner.adam, Learner.adagrad])
@pytest.mark.parametrize("widths", [WIDTHS, [5, 1, 16, 1]])
def test_stacked_copies_learn_what_each_would_learn_alone(update, widths):
    random = np.random.default_rng(0)
    inputs = random.normal(size=(120, 3, 8, 5))
    labels = random.normal(size=(120, 3, 8, 1))
    starts = np.stack(
        [initial_state(initial_layers(widths, seed)) for seed in range(3)]
    )

    def state_after(copies):
        learner = Learner(widths, starts[copies])
        for batch, wanted in zip(inputs[:, copies], labels[:, copies]):
            learner.backpropagate(batch, wanted, 1 / 8)
            update(learner, 0.01)
        return learner.state

    assert state_after(slice(None)) == pytest.approx(
        np.stack([state_after(n) for n in range(3)]), rel=1e-12
    )


def test_a_rows_prediction_does_not_depend_on_its_batch():
    random = np.random.default_rng(0)
    encoder = InputEncoder(
        {"x": (1.0, 2.0)}, {"kind": [str(number) for number in range(20)]}
    )
    model = Regressor(encoder, initial_layers([encoder.width, 47, 9, 31, 1], 1))
    rows = pa.record_batch(
        {
            "x": random.normal(size=5000),
            "kind": random.integers(0, 25, 5000).astype(str),
        }
    )
    whole = model.predict(rows)
    for start, length in ((0, 0), (7, 1), (3, 2), (100, 65), (1, 4999)):
        assert (
            model.predict(rows.slice(start, length)).tolist()
            == whole[start : start + length].tolist()
        )


def test_very_wide_inputs_are_expanded_a_few_rows_at_a_time():
    encoder = InputEncoder({}, {"kind": [str(number) for number in range(50_000)]})
    compact = encoder.compact(pa.record_batch({"kind": ["49999", None, "0"]}))
    assert [
        np.flatnonzero(inputs).tolist() for _, inputs in encoder.dense(compact)
    ] == [[49999], [], [0]]
