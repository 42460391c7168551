"""Track the parameters and metrics of training runs in a persistent run log."""

import time
from collections.abc import Mapping
from itertools import count
from typing import Self

from pyspark.sql import SparkSession

from lapsewatch.models.candidates import Leaderboard
from lapsewatch.models.tuning import SearchResult
from lapsewatch.schema import RUN_RECORD_SCHEMA
from lapsewatch.session import create_small_df, utc_now
from lapsewatch.stores.runs import RunStore


class RunTracker:
    """Context manager that buffers a job's runs and merges them into the run log on exit."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        # Start the counter at the current time so that ids keep increasing across jobs.
        self._ids = count(time.time_ns())
        self._records = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._records:
            records_df = create_small_df(self._spark, self._records, RUN_RECORD_SCHEMA)
            RunStore(self._spark, self._path).merge(records_df)
            self._records = []

    def log_run(
        self,
        name: str,
        params: Mapping,
        metrics: Mapping[str, float],
        parent_id: int | None = None,
    ) -> int:
        """Log a run and return its id. Params and metrics whose value is None are skipped."""
        run_id, now = next(self._ids), utc_now()
        entries = [
            ("param", k, str(v), None) for k, v in params.items() if v is not None
        ]
        entries += [
            ("metric", k, None, float(v)) for k, v in metrics.items() if v is not None
        ]
        self._records += [
            (next(self._ids), run_id, parent_id, name, *entry, now) for entry in entries
        ]
        return run_id

    def log_leaderboard(self, leaderboard: Leaderboard) -> None:
        """Log a parent run with the best candidate, and a child run for each candidate."""
        best = leaderboard.best
        results = leaderboard.standings
        parent_id = self.log_run(
            "compare candidates",
            {
                "candidates": len(results),
                "best_candidate": best and best.candidate.name,
            },
            {"best_val_f1": best and best.metrics["val_f1"]},
        )
        for result in results:
            params = {**result.candidate.family.defaults, "error": result.failure}
            self.log_run(result.candidate.name, params, result.metrics, parent_id)

    def log_search(self, search: SearchResult, model_name: str | None = None) -> None:
        """Log a parent run with the best hyperparameters, and a child run for each trial."""
        best = search.best
        parent_id = self.log_run(
            f"tune {model_name or search.candidate.name}",
            {"method": search.method, **(best.setting if best else {})},
            {"best_val_f1": best and best.metrics["f1"]},
        )
        for trial in search.trials:
            metrics = {
                "val_f1": trial.metrics.get("f1"),
                "val_auc": trial.metrics.get("roc_auc"),
            }
            params = {**trial.setting, "error": trial.failure}
            self.log_run(f"trial {trial.number}", params, metrics, parent_id)
