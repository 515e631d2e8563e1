"""End-to-end training workflow: validate, transform, train, analyze, deploy."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from enum import IntEnum

from pyspark.sql import DataFrame

from tabflow.execution import create_local_table
from tabflow.functions.versions import version_stamp
from tabflow.operators.evaluation import Metric, Slicing
from tabflow.operators.preprocessing import Preprocessing
from tabflow.operators.promotion import TIE_TOLERANCE
from tabflow.operators.tuning import QUICK_TUNING, TuningConfig
from tabflow.plans.analysis import analyze
from tabflow.plans.deliveries import read_validated_deliveries
from tabflow.plans.deployment import deploy_decisions, registered_bundles
from tabflow.plans.training import last_model_version, train
from tabflow.plans.transform import transform
from tabflow.plans.validation import validate
from tabflow.sources.csv_files import Source
from tabflow.sources.models import load_models
from tabflow.sources.store import CALL_SCHEMA, RunStore
from tabflow.spec import FeatureSpec


class Stage(IntEnum):
    """Workflow stages in execution order. A run can start at any stage."""

    VALIDATE = 1
    TRANSFORM = 2
    TRAIN = 3
    ANALYZE = 4
    DEPLOY = 5


@dataclass(frozen=True)
class StageContext:
    """State passed between stages. All other state is in the store, keyed by these versions."""

    data_version: str | None = None
    model_version: str | None = None
    trial_id: int | None = None
    deployment_flag: str | None = None


# The stage that populates each StageContext field.
_PRODUCER_STAGE_BY_FIELD = {
    "data_version": Stage.VALIDATE,
    "model_version": Stage.TRAIN,
    "trial_id": Stage.TRAIN,
    "deployment_flag": Stage.ANALYZE,
}


@dataclass(frozen=True)
class Workflow:
    """A training workflow that processes all of ``source`` as a single dataset.

    Attributes:
        source: Input rows with a ``split``: a DataFrame, a Parquet table or a folder of CSV splits.
        store: The run store that the stages read from and write to.
        code_version: Runs share a baseline and are compared only within the same code version.
        spec: The feature spec that defines column roles.
        tuning: The hyperparameter tuning trials to run.
        deployed_rivals_only: Compare the candidate with registered models only, not all analyzed models.
        tie_tolerance: The maximum relative difference between model errors that counts as a tie.
        rules: User-defined schema fields that override the frozen baseline schema.
        fail_on_anomalies: Fail after validation if any anomalies are found.
        report: Save the column distributions and the validation report.
        preprocessing: Custom feature preprocessing to use instead of the default.
        slicings: Slices to report in addition to the overall metrics. Defaults to each categorical feature.
        metrics: Custom metrics, keyed by name.
        intervals: Store confidence intervals with the metrics.
    """

    source: Source
    store: RunStore
    code_version: str
    spec: FeatureSpec
    tuning: TuningConfig = QUICK_TUNING
    deployed_rivals_only: bool = False
    tie_tolerance: float = TIE_TOLERANCE
    rules: DataFrame | None = None
    fail_on_anomalies: bool = False
    report: bool = True
    preprocessing: Preprocessing | None = None
    slicings: Sequence[Slicing] | None = None
    metrics: Mapping[str, Metric] | None = None
    intervals: bool = False

    def run(
        self, start: int = Stage.VALIDATE, last: StageContext = StageContext()
    ) -> StageContext:
        """Run all stages from ``start`` onward. To resume, pass the earlier stages' context as ``last``.

        Raises:
            NoTrainRowsError: If there are no training rows. No model is exported or registered.
        """
        *_, (_, context) = self.stages(start, last)
        return context

    def stages(
        self, start: int = Stage.VALIDATE, last: StageContext = StageContext()
    ) -> Iterator[tuple[Stage, StageContext]]:
        """Like ``run``, but yield after each stage so that the caller can record progress."""
        start = Stage(start)
        missing = [
            n
            for n, stage in _PRODUCER_STAGE_BY_FIELD.items()
            if stage < start and getattr(last, n) is None
        ]
        if missing:
            raise ValueError(
                f"A start at stage {start} needs the last {', '.join(missing)}."
            )
        steps = (
            self._validate,
            self._transform,
            self._train,
            self._analyze,
            self._deploy,
        )
        for stage, step in zip(Stage, steps):
            if stage >= start:
                last = step(last)
                yield stage, last

    def _validate(self, last: StageContext) -> StageContext:
        version = last.data_version or version_stamp()
        validate(
            self.store,
            self.source,
            self.code_version,
            self.spec,
            version,
            rules=self.rules,
            fail_on_anomalies=self.fail_on_anomalies,
            report=self.report,
        )
        return StageContext(version)

    def _transform(self, last: StageContext) -> StageContext:
        transform(
            self.store,
            self.source,
            self.code_version,
            self.spec,
            last.data_version,
            self.preprocessing,
        )
        return StageContext(last.data_version)

    def _train(self, last: StageContext) -> StageContext:
        model_version = last.model_version or self._interrupted_training(
            last.data_version
        )
        run = train(
            self.store,
            self.code_version,
            [last.data_version],
            self.tuning,
            model_version,
        )
        return StageContext(
            last.data_version, run.model_version, run.best_trials[last.data_version]
        )

    def _interrupted_training(self, data_version: str) -> str | None:
        """Return the latest model version for this data if its training started but exported nothing."""
        latest_version = last_model_version(
            self.store, self.code_version, [data_version]
        )
        return (
            None
            if self.store.exports.exists(
                self.code_version, data_version, latest_version
            )
            else latest_version
        )

    def _analyze(self, last: StageContext) -> StageContext:
        export_df = self.store.exports.read(
            code_version=self.code_version,
            data_version=last.data_version,
            model_version=last.model_version,
            trial_id=last.trial_id,
        )
        candidates = load_models(export_df)
        if not candidates:
            raise FileNotFoundError(f"{self.store.root} holds no export for {last}.")
        df = read_validated_deliveries(
            self.store, self.source, self.code_version, self.spec, last.data_version
        )
        registered_models = (
            load_models(registered_bundles(self.store))
            if self.deployed_rivals_only
            else None
        )
        decisions_df = analyze(
            self.store,
            df,
            candidates,
            self.spec,
            registered_models,
            slicings=self.slicings,
            tolerance=self.tie_tolerance,
            metrics=self.metrics,
            intervals=self.intervals,
        )
        return replace(last, deployment_flag=decisions_df.first().deployment_flag)

    def _deploy(self, last: StageContext) -> StageContext:
        decision = {"code_version": self.code_version, **asdict(last)}
        deploy_decisions(
            self.store, create_local_table(self.store.spark, [decision], CALL_SCHEMA)
        )
        return last
