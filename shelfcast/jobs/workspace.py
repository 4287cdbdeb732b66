"""Shared job context: input tables and output locations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession

from shelfcast.model.models import Models
from shelfcast.model.training import ModelFolder
from shelfcast.operators.panel import Panel
from shelfcast.session import tune_session
from shelfcast.settings import Settings
from shelfcast.sources.inputs import ParquetInputs
from shelfcast.sources.scratch import resolve_output_dir
from shelfcast.sources.tables import UpsertTable, StoreTable, Table


class Workspace:
    """Provides access to a job's input and output tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        model_dir: str | None = None,
    ):
        self.inputs = ParquetInputs(spark, data_dir)
        self.spark = tune_session(spark, self.inputs.size())
        self._model_dir = model_dir
        self._chosen_out_dir = out_dir

    @cached_property
    def out_dir(self) -> str:
        """The job's output directory."""
        return resolve_output_dir(self.spark, self._chosen_out_dir)

    @cached_property
    def stored_models(self) -> Models:
        """The existing models, loaded from ``model_dir`` if given and from the input tables otherwise."""
        return (
            ModelFolder(self.spark, self._model_dir).models()
            if self._model_dir
            else Models(self.inputs.trees())
        )

    def modelling_panel(self, settings: Settings) -> Panel:
        """Return the panel for a job that builds price features."""
        return self.inputs.panel(settings, profiled=True)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the output directory."""
        return f"{self.out_dir}/{name}"

    def model_folder(self) -> ModelFolder:
        """Return the directory where the job saves its trained models."""
        return ModelFolder(self.spark, self.path("models"))

    def table(self, name: str) -> Table:
        """Return an output table."""
        return Table(self.spark, self.path(name))

    def store_table(self, name: str) -> StoreTable:
        """Return an output table partitioned by store."""
        return StoreTable(self.spark, self.path(name))

    def keyed_table(
        self, name: str, key_cols: Sequence[str], order_cols: Sequence[str] = ()
    ) -> UpsertTable:
        """Return an output table that supports upserts on ``key_cols``."""
        return UpsertTable(self.spark, self.path(name), key_cols, order_cols)
