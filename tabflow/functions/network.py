"""NumPy kernels for training and scoring a feed-forward regressor on a batch of rows.

Spark partitions the rows and combines the results; this code runs inside each task.
The module is pickled by value, so executors need only NumPy and PyArrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

Layers = list[tuple[np.ndarray, np.ndarray]]

# Adam's beta1, beta2 and epsilon (avoids division by zero), and Adagrad's initial accumulator value.
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
EPSILON = 1e-7
ADAGRAD_START = 0.1

# Densify inputs in chunks of this many cells so that layer activations stay in the CPU cache.
_MAX_DENSE_CELLS = 1 << 14
_TILE_ROWS = 64


@dataclass(frozen=True)
class InputEncoder:
    """Encodes rows as model inputs: standardized numeric features followed by one-hot categoricals.

    The intermediate *compact* format has one value per feature, with categoricals stored as one-hot indices.
    """

    moments: dict[str, tuple[float | None, float | None]]
    vocabularies: dict[str, list[str]]

    @property
    def features(self) -> list[str]:
        return [*self.moments, *self.vocabularies]

    @property
    def width(self) -> int:
        return len(self.moments) + sum(map(len, self.vocabularies.values()))

    def without_scaling(self) -> InputEncoder:
        """Return an encoder for examples whose numeric features are already standardized."""
        return InputEncoder(dict.fromkeys(self.moments, (0.0, 1.0)), self.vocabularies)

    def renamed(self, name_map: Mapping[str, str]) -> InputEncoder:
        """Return an encoder with features renamed according to ``name_map``."""
        mappings = self.moments, self.vocabularies
        return InputEncoder(
            *(
                {name_map[name]: fitted for name, fitted in mapping.items()}
                for mapping in mappings
            )
        )

    def compact(self, batch: pa.RecordBatch) -> np.ndarray:
        """Encode a batch in compact format. Null or non-finite numbers become 0; unknown categories become -1."""
        encoded = np.zeros((batch.num_rows, len(self.features)))
        for col_idx, (name, (mean, std)) in enumerate(self.moments.items()):
            if mean is not None:
                values = batch[name].to_numpy(zero_copy_only=False)
                encoded[:, col_idx] = np.where(
                    np.isfinite(values), (values - mean) / (std or 1.0), 0
                )
        offset = len(self.moments)
        for col_idx, (name, vocabulary) in enumerate(self.vocabularies.items(), offset):
            vocab_indices = pc.index_in(
                batch[name], pa.array(vocabulary, batch[name].type)
            )
            encoded[:, col_idx] = pc.add(vocab_indices, offset).fill_null(-1).to_numpy()
            offset += len(vocabulary)
        return encoded

    def dense(self, compact_rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(slice, dense inputs)`` chunks of ``compact_rows``, sized to limit memory for wide inputs."""
        num_numeric, width = len(self.moments), self.width
        chunk_size = max(
            1, _MAX_DENSE_CELLS // (width * int(np.prod(compact_rows.shape[1:-1])))
        )
        for start in range(0, len(compact_rows), chunk_size):
            chunk = compact_rows[start : start + chunk_size]
            inputs = np.zeros((*chunk.shape[:-1], width + 1), compact_rows.dtype)
            inputs[..., :num_numeric] = chunk[..., :num_numeric]
            np.put_along_axis(
                inputs, chunk[..., num_numeric:].astype(np.intp), 1, axis=-1
            )
            yield slice(start, start + chunk_size), inputs[..., :width]


@dataclass(frozen=True, eq=False)
class Regressor:
    """A network bundled with the feature transform used to train it.

    ``preprocessing`` holds, as JSON, any user-defined transform from raw rows to the encoder's features.
    """

    encoder: InputEncoder
    layers: Layers
    preprocessing: str | None = None

    @property
    def widths(self) -> list[int]:
        """The input dimension followed by the number of units in each layer."""
        return [self.encoder.width, *(len(bias) for _, bias in self.layers)]

    @property
    def parameter_count(self) -> int:
        return sum(weights.size + bias.size for weights, bias in self.layers)

    @property
    def size(self) -> int:
        """The approximate serialized size of the model in bytes."""
        vocab_bytes = sum(
            len(value.encode())
            for values in self.encoder.vocabularies.values()
            for value in values
        )
        return 8 * self.parameter_count + vocab_bytes

    def for_transformed_rows(self) -> Regressor:
        """Return an equivalent model for examples that are already preprocessed and scaled."""
        return Regressor(self.encoder.without_scaling(), self.layers)

    def predict(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return one prediction per row."""
        return self.predict_compact(self.encoder.compact(batch))

    def predict_compact(self, compact_rows: np.ndarray) -> np.ndarray:
        """Score compact rows in fixed-shape tiles. Rounding in matrix multiplication depends on the
        operand shapes, and identical rows must get identical predictions in any batch.
        """
        tiles = pad_to_groups(compact_rows, _TILE_ROWS)
        predictions = np.empty(tiles.shape[:-1])
        for tile_slice, inputs in self.encoder.dense(tiles):
            predictions[tile_slice] = forward_pass(self.layers, inputs)[-1][..., 0]
        return predictions.ravel()[: len(compact_rows)]


def pad_to_groups(rows: np.ndarray, *shape: int) -> np.ndarray:
    """Reshape ``rows`` into groups of the given shape, zero-padding the last group."""
    padding = np.zeros((-len(rows) % int(np.prod(shape)), rows.shape[1]), rows.dtype)
    return np.concatenate([rows, padding]).reshape(-1, *shape, rows.shape[1])


def forward_pass(layers: Layers, inputs: np.ndarray) -> list[np.ndarray]:
    """Return the inputs followed by each layer's activations. All layers except the last apply ReLU."""
    activations = [inputs]
    for depth, (weights, bias) in enumerate(layers, 1):
        output = activations[-1] @ weights
        output += bias[..., None, :]
        if depth < len(layers):
            np.maximum(output, 0.0, out=output)
        activations.append(output)
    return activations


def unpack_layers(parameters: np.ndarray, widths: Sequence[int]) -> Layers:
    """Unpack the last axis into weight and bias views, so an optimizer can update all layers at once."""
    layers, start = [], 0
    for fan_in, fan_out in pairwise(widths):
        end = start + fan_in * fan_out
        weights = parameters[..., start:end].reshape(
            *parameters.shape[:-1], fan_in, fan_out
        )
        layers.append((weights, parameters[..., end : end + fan_out]))
        start = end + fan_out
    return layers


def init_layers(widths: Sequence[int], seed: int) -> Layers:
    """Initialize layers with Glorot-uniform weights and zero biases."""
    rng = np.random.default_rng(seed)
    return [
        (rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape)), np.zeros(shape[1]))
        for shape in pairwise(widths)
    ]


def init_learner_state(layers: Layers) -> np.ndarray:
    """Build the initial ``Learner`` state for ``layers``, with the moments and step count set to zero."""
    parameters = np.concatenate([param.ravel() for layer in layers for param in layer])
    return np.concatenate([parameters, np.zeros(2 * len(parameters) + 1)])


class Learner:
    """Trains a single network, or a stack of independent replicas in lockstep.

    The state is a flat vector that can be averaged and saved: the parameters, the optimizer's first and
    second moments, and the step count. A stack has one row per replica, all with the same step count.
    """

    def __init__(
        self, widths: Sequence[int], state: np.ndarray, dtype: type = np.float64
    ):
        self.steps = float(state.flat[-1])
        self._vectors = np.array(np.split(state[..., :-1], 3, axis=-1), dtype)
        self.parameters, self.first, self.second = self._vectors
        self.gradient = np.zeros_like(self.parameters)
        self._layers = unpack_layers(self.parameters, widths)
        self._slopes = unpack_layers(self.gradient, widths)

    @property
    def state(self) -> np.ndarray:
        steps = np.full((*self.parameters.shape[:-1], 1), self.steps)
        return np.concatenate([*self._vectors, steps], axis=-1)

    def backpropagate(
        self, inputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray | float
    ) -> np.ndarray:
        """Store the gradient of the weighted sum of squared errors in ``gradient`` and return the errors.

        Arguments have axes (row, value), or (replica, row, value) for a stack.
        """
        activations = forward_pass(self._layers, inputs)
        errors = activations[-1] - labels
        grad = 2 * sample_weights * errors
        for depth in reversed(range(len(self._layers))):
            np.matmul(activations[depth].mT, grad, out=self._slopes[depth][0])
            np.add.reduce(grad, axis=-2, out=self._slopes[depth][1])
            if depth:
                weights = self._layers[depth][0].mT
                grad = grad * weights if grad.shape[-1] == 1 else grad @ weights
                grad *= activations[depth] > 0
        return errors

    def adam(self, learning_rate: float) -> None:
        """Apply one Adam update. Moments are stored as decayed sums, so converting them to
        bias-corrected means takes only two scalar factors and avoids extra passes over the arrays.
        """
        self.steps += 1
        self.first *= FIRST_DECAY
        self.first += self.gradient
        update = np.square(self.gradient)
        self.second *= SECOND_DECAY
        self.second += update
        mean_scale = (1 - FIRST_DECAY) / (1 - FIRST_DECAY**self.steps)
        rms_scale = ((1 - SECOND_DECAY) / (1 - SECOND_DECAY**self.steps)) ** 0.5
        np.sqrt(self.second, out=update)
        update += EPSILON / rms_scale
        np.divide(self.first, update, out=update)
        update *= learning_rate * mean_scale / rms_scale
        self.parameters -= update
        if int(self.steps) % 100 == 0:
            # Flush tiny values to zero so the momentum of dead units does not decay into slow subnormal floats.
            self.first[np.abs(self.first) < 1e-25] = 0

    def adagrad(self, learning_rate: float) -> None:
        self.steps += 1
        self.second += self.gradient * self.gradient
        self.parameters -= (
            learning_rate * self.gradient / np.sqrt(self.second + ADAGRAD_START)
        )


OPTIMIZERS = {"adam": Learner.adam, "adagrad": Learner.adagrad}

cloudpickle.register_pickle_by_value(sys.modules[__name__])
