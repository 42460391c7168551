"""Model packages: a fitted model with its name, feature order and baseline metrics."""

import hashlib
import math
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from lapsewatch.concurrency import run_concurrently
from lapsewatch.functions.numeric import column
from lapsewatch.models.scorers import (
    BlendedModel,
    LinearModel,
    BlendMember,
    MllibModel,
    Scorer,
)
from lapsewatch.operators.scaling import ScalerStats
from lapsewatch.schema import LABEL_COL
from lapsewatch.session import utc_now
from lapsewatch.sources.files import VersionedDocument, StorageDirectory
from lapsewatch.sources.inputs import is_table, read_table

PRODUCTION = "production"


class PackageError(Exception):
    """Raised when a model package is missing, incomplete or ambiguous."""


@dataclass(frozen=True)
class ModelPackage:
    """A fitted model with the metadata needed to store, serve and monitor it.

    ``performance`` holds the available baseline metrics. ``candidate`` names the candidate that
    produced the model, so that retraining can reuse it. ``baseline`` holds the training users,
    which serve as the reference dataset for data drift detection.
    """

    name: str
    model: Scorer
    performance: Mapping[str, float] = field(default_factory=dict)
    trained_at: datetime = field(default_factory=utc_now)
    candidate: str | None = None
    baseline: DataFrame | None = field(default=None, compare=False)

    @property
    def features(self) -> tuple[str, ...]:
        return self.model.features

    def package_name(self, stage: str = PRODUCTION) -> str:
        """Return the package's storage name for the given stage."""
        return f"{self.name.replace(' ', '_')}_{stage}"

    def folder_name(self, stage: str = PRODUCTION) -> str:
        """Return a path-safe package name, with a hash suffix so similar names do not collide."""
        slug = re.sub(r"[^A-Za-z0-9]+", "_", self.package_name(stage)).strip("_")
        return f"{slug}-{hashlib.sha256(self.name.encode()).hexdigest()[:8]}"


def filter_finite_metrics(metrics: Mapping[str, float | None]) -> dict[str, float]:
    """Return only the metrics that have a finite value."""
    return {
        name: value
        for name, value in metrics.items()
        if value is not None and math.isfinite(value)
    }


def save_package(
    spark: SparkSession, package: ModelPackage, base_dir: str, stage: str = PRODUCTION
) -> str:
    """Write a package to its own subdirectory of ``base_dir`` and return that path.

    Saving under an existing name replaces that package. The metadata is published last, so the
    update is atomic: readers see either the old package or the new one.
    """
    path = f"{base_dir}/{package.folder_name(stage)}"
    model = package.model
    _metadata(spark, path).publish(
        {
            "model_name": package.name,
            "model_type": model.model_type,
            "candidate": package.candidate,
            "training_timestamp": package.trained_at.isoformat(),
            "performance": dict(package.performance),
            "feature_columns": package.features,
            "feature_count": len(package.features),
            "model": _save_model(spark, model, path),
            "baseline": _save_baseline(package, path),
        }
    )
    return path


def load_package(spark: SparkSession, path: str) -> ModelPackage:
    """Load a package from the path returned by :func:`save_package`."""
    with _translate_package_errors(path):
        metadata = _metadata(spark, path).read()
        features = tuple(metadata["feature_columns"])
        baseline_dir = metadata.get("baseline")
        if len(features) != metadata["feature_count"]:
            raise ValueError("the feature list does not match the feature count")
        return ModelPackage(
            name=metadata["model_name"],
            model=_load_model(spark, path, features, metadata),
            performance=filter_finite_metrics(metadata["performance"]),
            trained_at=datetime.fromisoformat(metadata["training_timestamp"]),
            candidate=metadata["candidate"],
            baseline=(
                spark.read.parquet(f"{path}/{baseline_dir}") if baseline_dir else None
            ),
        )


def load_packages(
    spark: SparkSession, path: str, name: str | None = None
) -> list[ModelPackage]:
    """Load the latest package for each model at a path, or only for ``name``, sorted by name.

    The path can be a single package, a directory of packages, or a Parquet table of linear models
    with one row per model. Partially written packages in a directory are skipped.
    """
    if paths := _list_published_packages(spark, path):
        latest_paths = {
            model: path
            for model, _, path in sorted(_read_package_summary(spark, p) for p in paths)
        }
        return [
            load_package(spark, latest_paths[model])
            for model in latest_paths
            if name in (None, model)
        ]
    if not is_table(spark, path):
        raise PackageError(f"There is no model package at {path}")
    with _translate_package_errors(path):
        models_df = read_table(spark, path)
        if name is not None:
            models_df = models_df.filter(col("model_name") == name)
        return sorted(
            map(_build_linear_package, models_df.collect()),
            key=lambda package: package.name,
        )


def find_package(
    spark: SparkSession, path: str, name: str | None = None
) -> ModelPackage:
    """Return the latest package for a model. ``name`` is optional if there is only one model."""
    packages = load_packages(spark, path, name)
    if not packages:
        raise PackageError(f"There is no model package named {name!r} at {path}")
    if len(packages) > 1:
        raise PackageError(f"There are several models at {path}; name the one to use")
    return packages[0]


@contextmanager
def _translate_package_errors(path: str) -> Iterator[None]:
    try:
        yield
    except FileNotFoundError as error:
        raise PackageError(f"There is no model package at {path}") from error
    except (
        AnalysisException,
        AttributeError,
        KeyError,
        TypeError,
        ValueError,
    ) as error:
        raise PackageError(
            f"The model package at {path} is incomplete: {error}"
        ) from error


def _metadata(spark: SparkSession, path: str) -> VersionedDocument:
    return VersionedDocument(spark, f"{path}/metadata")


def _list_published_packages(spark: SparkSession, path: str) -> list[str]:
    if _metadata(spark, path).version():
        return [path]
    child_paths = [f"{path}/{entry}" for entry in StorageDirectory(spark, path).names()]
    return [
        child_path
        for child_path in child_paths
        if _metadata(spark, child_path).version()
    ]


def _read_package_summary(spark: SparkSession, path: str) -> tuple[str, datetime, str]:
    """Return a package's model name, training timestamp and path without loading the model."""
    with _translate_package_errors(path):
        metadata = _metadata(spark, path).read()
        return (
            metadata["model_name"],
            datetime.fromisoformat(metadata["training_timestamp"]),
            path,
        )


def _build_linear_package(row: Row) -> ModelPackage:
    model = LinearModel(
        tuple(row.feature_columns),
        tuple(row.coefficients),
        row.intercept,
        row.model_type,
    )
    performance = filter_finite_metrics(
        row.performance.asDict() if row.performance else {}
    )
    return ModelPackage(row.model_name, model, performance, row.training_timestamp)


def _save_baseline(package: ModelPackage, path: str) -> str | None:
    """Write the baseline's label and model feature columns to Parquet, excluding user ids."""
    if package.baseline is None:
        return None
    baseline_dir = f"baseline-{uuid.uuid4().hex[:12]}"
    selected_cols = [
        name
        for name in package.baseline.columns
        if name in (*package.features, LABEL_COL)
    ]
    package.baseline.select(*map(column, selected_cols)).write.parquet(
        f"{path}/{baseline_dir}"
    )
    return baseline_dir


def _save_model(spark: SparkSession, model: Scorer, path: str) -> dict:
    """Write any artifacts too large to store inline, and return the model's metadata entry."""
    if isinstance(model, LinearModel):
        return {"coefficients": model.coefficients, "intercept": model.intercept}
    if isinstance(model, BlendedModel):
        tasks = [
            partial(_save_model, spark, member.model, path) for member in model.members
        ]
        members = [
            {
                **member._asdict(),
                "model_type": member.model.model_type,
                "model": model_spec,
            }
            for member, model_spec in zip(
                model.members, run_concurrently(spark, tasks), strict=True
            )
        ]
        return {"members": members}
    model_spec = {"pipeline": f"pipeline-{uuid.uuid4().hex[:12]}"}
    model.pipeline.save(f"{path}/{model_spec['pipeline']}")
    return model_spec | ({"scaling": asdict(model.scaling)} if model.scaling else {})


def _load_model(
    spark: SparkSession, path: str, features: tuple[str, ...], metadata: dict
) -> Scorer:
    model_spec = metadata["model"]
    if "members" in model_spec:
        tasks = [
            partial(_load_model, spark, path, features, member)
            for member in model_spec["members"]
        ]
        members = [
            BlendMember(member["name"], member["weight"], model)
            for member, model in zip(
                model_spec["members"], run_concurrently(spark, tasks), strict=True
            )
        ]
        return BlendedModel(tuple(members))
    if "pipeline" not in model_spec:
        coefficients = tuple(model_spec["coefficients"])
        return LinearModel(
            features, coefficients, model_spec["intercept"], metadata["model_type"]
        )
    pipeline_path = f"{path}/{model_spec['pipeline']}"
    if not StorageDirectory(spark, pipeline_path).exists():
        raise ValueError(f"{pipeline_path} is missing")
    scaler_stats = (
        ScalerStats(**model_spec["scaling"]) if "scaling" in model_spec else None
    )
    return MllibModel(
        features,
        PipelineModel.load(pipeline_path),
        metadata["model_type"],
        scaler_stats,
    )
