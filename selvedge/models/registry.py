"""A model registry that tracks training runs and model versions."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, map_from_arrays, max_by

from selvedge.sources.lakehouse import Lakehouse

_RUN_SCHEMA = (
    "model_name string, version int, run_name string, parameters map<string, string>, "
    "metrics map<string, double>, registered_at timestamp"
)


class Savable(Protocol):
    def save(self, path: str) -> None:
        """Write the model to a new directory."""


class ModelRegistry:
    """Saves models under ``<root>/models`` and logs one row per version in ``gold.model_runs``."""

    def __init__(self, lakehouse: Lakehouse):
        self.spark = lakehouse.spark
        self._lakehouse = lakehouse
        self._runs = lakehouse.table("gold", "model_runs").create(_RUN_SCHEMA)

    def runs(self, model_name: str | None = None) -> DataFrame:
        runs = self._runs.read()
        return runs.filter(col("model_name") == model_name) if model_name else runs

    def newest_path(self, model_name: str) -> str | None:
        """Return the path of the model's latest version, or None if no version is registered."""
        run_name = self.runs(model_name).agg(max_by("run_name", "version")).first()[0]
        return run_name and self.path(run_name)

    def path(self, run_name: str) -> str:
        return f"{self._lakehouse.root}/models/{run_name}"

    def register(
        self,
        model_name: str,
        model: Savable,
        parameters: Mapping[str, object],
        metrics: Mapping[str, float | None],
    ) -> int:
        """Save a new model version and return its version number. Earlier versions are retained.

        The run is logged only after the model is saved, so an interrupted run is never registered.
        """
        run_name = (
            f"{model_name.removesuffix('_model').replace('_', '-')}-{uuid.uuid4()}"
        )
        model.save(self.path(run_name))
        version = (self.runs(model_name).agg(F.max("version")).first()[0] or 0) + 1
        run = {
            "model_name": lit(model_name),
            "version": lit(version),
            "run_name": lit(run_name),
            "parameters": _to_map_column(
                {name: str(value) for name, value in parameters.items()}
            ),
            "metrics": _to_map_column(metrics),
            "registered_at": current_timestamp(),
        }
        self._runs.append_row(run)
        return version


def _to_map_column(mapping: Mapping[str, object]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
