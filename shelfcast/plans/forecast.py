"""Generate forecasts from a panel and its models, in long format or in a template's wide format."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.columns import builtin_feature_names
from shelfcast.functions.dates import format_label
from shelfcast.functions.names import alias_expressions
from shelfcast.model.models import Models
from shelfcast.model.recursive import recursive_forecast
from shelfcast.operators.blocks import Blocks
from shelfcast.operators.keys import require_non_null
from shelfcast.operators.panel import Panel
from shelfcast.plans.features import build_feature_table, with_complete_history
from shelfcast.sources.csv import CsvTable

log = logging.getLogger(__name__)


def forecast(
    panel: Panel,
    models: Models,
    keep_columns: Sequence[str] = (),
    blocks: Blocks | None = None,
) -> DataFrame:
    """Forecast the panel's horizon recursively, passing through the feature or series columns in ``keep_columns``.

    Only the last days of the feature table are built, and only the features that the models split on are computed.
    ``blocks`` must match the blocks used in training.
    """
    settings = panel.settings
    carry = [
        name for name in keep_columns if name not in builtin_feature_names(settings)
    ]
    tail = build_feature_table(
        panel, settings.last_day - settings.recent_reach + 1, blocks, carry
    )
    return recursive_forecast(
        with_complete_history(tail, panel) if blocks else tail,
        models,
        settings,
        keep_columns,
    )


def compute_daily_totals(predictions: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate by forecast day: step label (``F1``, ...), series count, total prediction and any ``extra_aggs``."""
    aggs = alias_expressions(
        n_series="count(*)", total_prediction="sum(prediction)", **extra_aggs
    )
    totals = predictions.groupBy("d", "step").agg(*aggs)
    return totals.selectExpr(
        "d", f"{format_label('F', 'step')} AS step_label", "* EXCEPT (d, step)"
    )


def log_daily_totals(predictions: DataFrame) -> None:
    """Log each forecast day's total, a quick check for forecasts that diverge or decay to zero."""
    for day in sorted(compute_daily_totals(predictions).collect()):
        log.info(
            "%s (day %d): %.2f units in %d series",
            day.step_label,
            day.d,
            day.total_prediction,
            day.n_series,
        )


def fill_template(
    template: DataFrame, predictions: DataFrame, horizon: int
) -> DataFrame:
    """Pivot predictions to one row per template id, with one ``F<step>`` column per day.

    An id with no prediction for the first day gets zeros for every day, even if it is released later.
    """
    series = predictions.groupBy("id").agg(
        *alias_expressions(
            by_step="map_from_entries(collect_list(struct(step, prediction)))"
        )
    )
    requested_ids = require_non_null(
        template.select("id").distinct(), ["id"], "the template"
    )
    return requested_ids.join(
        series.filter("by_step[1] IS NOT NULL").hint("merge"), "id", "left"
    ).selectExpr(
        "id",
        *(
            f"coalesce(by_step[{step}], 0D) AS F{step}"
            for step in range(1, horizon + 1)
        ),
    )


def read_forecast_file(table: CsvTable) -> DataFrame:
    """Read a saved forecast and lowercase its column names.

    CSV can't distinguish an empty string from null. Ids are never null, so null ids are restored to empty strings.
    """
    df = table.read().fillna({"id": ""})
    return df.toDF(*(name.lower() for name in df.columns))
