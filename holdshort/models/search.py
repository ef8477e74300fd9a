"""Hyperparameter search using cross-validated weighted F1."""

import random
import statistics
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, run_concurrently, create_local_df
from holdshort.functions.scalars import DEFAULT_SEED
from holdshort.models.base import Models, Setting, TrainingSet
from holdshort.operators.metrics import confusion_counts, with_quality
from holdshort.sources.versions import VersionedFolder

_TIE_TOLERANCE = 1e-12


class TooFewRows(ValueError):
    """Raised when a class has fewer rows than there are folds, so some folds cannot be scored."""


@dataclass(frozen=True)
class Trial:
    """Per-fold validation and optional training weighted F1 for one hyperparameter setting."""

    setting: Setting
    fold_f1: Sequence[float]
    train_f1: Sequence[float] = ()

    @property
    def mean_f1(self) -> float:
        return statistics.fmean(self.fold_f1)

    @property
    def sd_f1(self) -> float:
        return statistics.pstdev(self.fold_f1)

    @property
    def mean_train_f1(self) -> float | None:
        return statistics.fmean(self.train_f1) if self.train_f1 else None


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean F1, choosing the first on ties."""
    best_f1 = max(trial.mean_f1 for trial in trials)
    return next(trial for trial in trials if trial.mean_f1 >= best_f1 - _TIE_TOLERANCE)


def sample_settings(
    grid: Sequence[Setting], n: int, seed: int = DEFAULT_SEED
) -> list[Setting]:
    """Sample `n` settings uniformly without replacement. A larger `n` extends the same sample."""
    return random.Random(seed).sample(list(grid), len(grid))[:n]


class _TrialBatch:
    """A batch of settings fitted together on every fold, with their out-of-fold predictions."""

    def __init__(
        self, model_cls: type[Models], data: TrainingSet, settings: Sequence[Setting]
    ):
        self._data, self.settings = data, settings
        self.models = model_cls.fit(data, settings, data.folds)
        predictions = self.models.predict(data.real_rows).drop(*data.features)
        self.predictions = (
            predictions if model_cls.predicts_cheaply else checkpoint(predictions)
        )

    def final_predictions(self, setting: Setting) -> DataFrame:
        """Return the predictions for one setting, with calibrated scores."""
        setting_no = self.settings.index(setting)
        predictions = self.predictions
        calibrated = self.models.calibrated(self._data, setting_no)
        if calibrated is not self.models:
            predictions = calibrated.predict(self._data.real_rows)
        setting_predictions = predictions.filter(f"setting_no = {setting_no}")
        return setting_predictions.drop("setting_no", *self._data.features)


def cross_validate(
    model_cls: type[Models], data: TrainingSet, setting: Setting
) -> DataFrame:
    """Return out-of-fold predictions for every row using the given setting."""
    return _TrialBatch(model_cls, data, [setting]).final_predictions(setting)


class Search:
    """Cross-validates every setting, batching those that can share passes over the data.

    Using `TrainingSet.refitted` prevents a fold's labels from leaking into its own features.

    If a `store` is given, each completed trial is saved to it. A search restarted on the same
    data loads those trials instead of rerunning them.
    """

    def __init__(
        self,
        model_cls: type[Models],
        data: TrainingSet,
        settings: Sequence[Setting],
        store: VersionedFolder | None = None,
        score_training: bool = False,
    ):
        if min(data.class_sizes()) < data.n_folds:
            raise TooFewRows(
                f"Each label needs {data.n_folds} rows; found {data.class_sizes()}."
            )
        self._family = model_cls
        self._data = data
        self._store = store
        self._score_training = score_training
        self._fingerprint = _fingerprint(data, score_training) if store else None
        self._leading_batch: _TrialBatch | None = None

        completed = self._stored_trials(settings)
        for batch in _batches(
            [s for s in dict.fromkeys(settings) if s not in completed]
        ):
            fitted_batch = _TrialBatch(model_cls, data, batch)
            for trial in self._score(fitted_batch):
                completed[trial.setting] = trial
                self._record(trial)
            if (
                select_best_trial(
                    [completed[s] for s in settings if s in completed]
                ).setting
                in batch
            ):
                self._leading_batch = fitted_batch
        self.trials = [completed[setting] for setting in settings]
        self.best = select_best_trial(self.trials)

    def table(self) -> DataFrame:
        """Return one row per trial, in the order the settings were given."""
        return create_local_df(
            self._data.rows.sparkSession,
            [
                (
                    i,
                    str(t.setting),
                    t.fold_f1,
                    t.mean_f1,
                    t.sd_f1,
                    t.mean_train_f1,
                    t is self.best,
                )
                for i, t in enumerate(self.trials, start=1)
            ],
            "trial_no int, setting string, fold_f1 array<double>, mean_f1 double, sd_f1 double,"
            " mean_train_f1 double, is_best boolean",
        )

    def held_out_predictions(self) -> DataFrame:
        """Return out-of-fold predictions for every row using the best setting."""
        batch = self._leading_batch
        if batch is None or self.best.setting not in batch.settings:
            return cross_validate(self._family, self._data, self.best.setting)
        return batch.final_predictions(self.best.setting)

    def refit(self) -> Models:
        """Refit the best setting on all rows."""
        data = self._data.final or self._data
        return self._family.fit(data, [self.best.setting]).calibrated(data, 0)

    def _score(self, batch: _TrialBatch) -> list[Trial]:
        def compute_train_f1() -> dict:
            return _compute_f1_by_fold(batch.models.training_counts(self._data))

        validation_f1, train_f1 = run_concurrently(
            self._data.rows.sparkSession,
            [
                lambda: _compute_f1_by_fold(
                    confusion_counts(batch.predictions, ["setting_no", "fold"])
                ),
                compute_train_f1 if self._score_training else dict,
            ],
        )
        return [
            Trial(s, validation_f1[i], train_f1.get(i, []))
            for i, s in enumerate(batch.settings)
        ]

    def _stored_trials(self, settings: Sequence[Setting]) -> dict[Setting, Trial]:
        if self._store is None:
            return {}
        records = (
            self._store.version(number).notes for number in self._store.numbers()
        )
        records_by_key = {
            r["setting"]: r for r in records if r["fingerprint"] == self._fingerprint
        }
        return {
            setting: Trial(setting, record["fold_f1"], record["train_f1"])
            for setting in settings
            if (record := records_by_key.get(_get_setting_key(setting)))
        }

    def _record(self, trial: Trial) -> None:
        if self._store is not None:
            with self._store.publish() as version:
                version.notes.update(
                    fingerprint=self._fingerprint,
                    setting=_get_setting_key(trial.setting),
                    fold_f1=trial.fold_f1,
                    train_f1=trial.train_f1,
                )


def _batches(settings: Sequence[Setting]) -> Iterator[list[Setting]]:
    batch = []
    for setting in settings:
        if batch and sum(s.batch_share for s in [*batch, setting]) > 1:
            yield batch
            batch = []
        batch.append(setting)
    if batch:
        yield batch


def _compute_f1_by_fold(counts: DataFrame) -> dict[int, list[float]]:
    metrics_df = with_quality(counts)
    scores = {}
    for setting_no, _, f1 in sorted(
        metrics_df.select("setting_no", "fold", "weighted_f1").collect()
    ):
        scores.setdefault(setting_no, []).append(f1)
    return scores


def _get_setting_key(setting: Setting) -> str:
    values = {f.name: getattr(setting, f.name) for f in fields(setting) if f.compare}
    return f"{type(setting).__name__}{values}"


def _fingerprint(data: TrainingSet, score_training: bool) -> str:
    """Return a cache key that changes with the rows, fold assignments or features."""
    summary = data.rows.agg(
        F.bit_xor(F.xxhash64("row_id", "label", "trains")),
        *[F.format_string("%.8e", F.avg(name)) for name in data.features],
    )
    return str([score_training, *data.features, *summary.first()])
