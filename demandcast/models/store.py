"""Saving and loading models.

A saved model is a published folder containing ``parameters`` (Parquet), ``settings.json`` and any
additional tables written by its training job.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.errors import ModelMismatchError
from demandcast.models.attention import AttentionNetwork
from demandcast.models.base import StorableModel
from demandcast.models.linear import LinearModel
from demandcast.models.scoring import EFFECT
from demandcast.models.trailing_mean import TrailingMeanModel
from demandcast.operators.series import DailySeries
from demandcast.settings import WEEK, SeriesSpec
from demandcast.sources.publishing import is_published, get_published_path
from demandcast.sources.storage import Folder
from demandcast.sources.tables import TABLE_SCHEMAS, enforce_schema

_MODEL_CLASSES = {
    cls.kind: cls for cls in (TrailingMeanModel, LinearModel, AttentionNetwork)
}


@dataclass(frozen=True)
class SavedModel:
    """A model and any training metadata saved with it.

    Time indices are relative to ``first_date``. ``menus`` holds (menu, menu_id) and, if the model
    uses the menu as a feature, each menu's ``effect``.
    """

    model: StorableModel
    first_date: date | None = None
    menus: DataFrame | None = None

    def align(self, series: DailySeries, with_ids: bool = False) -> DailySeries:
        """Align ``series`` with the model's time index, menu effects and, optionally, menu IDs.

        Menus unseen in training get the next available ID and the unadjusted global forecast.
        """
        series = series.counted_from(self.first_date)
        if with_ids:
            series = series.with_menu_ids(self.menus)
        if not self.has_effects:
            return series
        num_levels = len(self.model.spec.levels)
        effect = F.coalesce(EFFECT, F.lit([1.0] * num_levels + [0.0] * num_levels))
        joined = series.by_menu().join(
            self.menus.select("menu", EFFECT), "menu", "left"
        )
        return replace(series, frame=joined.withColumn(EFFECT, effect))

    @property
    def has_effects(self) -> bool:
        return self.menus is not None and EFFECT in self.menus.columns


def write_small_table(spark: SparkSession, table: pa.Table, path: str) -> None:
    """Write a single Parquet file. Intended for tables whose size depends only on the settings."""
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def save_model(spark: SparkSession, saved: SavedModel, folder: str, **metadata) -> None:
    """Write a model to a folder provided by ``publish``, merging ``metadata`` into its settings."""
    write_small_table(spark, saved.model.to_table(), f"{folder}/parameters")
    settings = {
        "kind": saved.model.kind,
        "windows": asdict(saved.model.spec),
        "first_date": saved.first_date and saved.first_date.isoformat(),
    }
    Folder(spark, folder).write_text(
        "settings.json", json.dumps(settings | metadata, indent=2)
    )


def _settings(spark: SparkSession, folder: str) -> dict:
    return json.loads(Folder(spark, folder).read_text("settings.json"))


def saved_spec(
    spark: SparkSession, path: str, spec: SeriesSpec | None = None
) -> SeriesSpec:
    """Return the spec of the model ``load_model`` would load, without triggering a Spark job."""
    if not is_published(spark, path):
        return spec or WEEK
    return SeriesSpec(**_settings(spark, get_published_path(spark, path))["windows"])


def load_model(
    spark: SparkSession, path: str, spec: SeriesSpec | None = None
) -> SavedModel:
    """Load the model published at ``path``, validating its shape against ``spec`` if given.

    ``path`` may also be a Parquet table of linear models keyed by ``horizon_days``. In that case
    ``spec`` selects the model and defaults to ``WEEK``.
    """
    if not is_published(spark, path):
        return SavedModel(model_from_weights(spark.read.parquet(path), spec or WEEK))
    folder = get_published_path(spark, path)
    settings = _settings(spark, folder)
    model_spec = SeriesSpec(**settings["windows"])
    if spec and spec.shape != model_spec.shape:
        raise ModelMismatchError(
            f"the model in {path} was made for {model_spec}, not {spec}"
        )
    params = spark.read.parquet(f"{folder}/parameters").toArrow()
    first_date = settings["first_date"] and date.fromisoformat(settings["first_date"])
    menus = None
    if Folder(spark, folder).exists("menus"):
        effect = f", {EFFECT} array<double>" if settings.get("menu_effects") else ""
        menus = spark.read.schema(f"menu string, menu_id bigint{effect}").parquet(
            f"{folder}/menus"
        )
    return SavedModel(
        _MODEL_CLASSES[settings["kind"]].from_table(params, model_spec),
        first_date,
        menus,
    )


def model_from_weights(
    weights: DataFrame, spec: SeriesSpec, horizon_days: int | None = None
) -> LinearModel:
    """Build a model from the first ``spec.horizon`` steps of the weights for ``horizon_days``."""
    model_key = horizon_days or spec.horizon
    df = enforce_schema(
        weights, TABLE_SCHEMAS["model_weights"], "model weights"
    ).filter(f"horizon_days = {model_key} AND step <= {spec.horizon}")
    # Collect at most one extra row, which detects an oversized table and bounds driver memory.
    return LinearModel.from_table(
        df.limit(spec.horizon * len(spec.levels) + 1).toArrow(), spec
    )
