"""Build training sets from the feature table, for the built-in boosting or in all-numeric form for any learner."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, replace

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.columns import (
    EVENT_COLUMNS,
    PRODUCT_COLUMNS,
    builtin_feature_names,
    model_feature_names,
    spine_columns,
)
from shelfcast.model.training_set import TrainingSet
from shelfcast.operators.blocks import Blocks
from shelfcast.operators.categories import attach_codes, get_input_categories
from shelfcast.operators.packed import PackedFeatures
from shelfcast.operators.panel import Panel
from shelfcast.plans.features import (
    build_feature_table,
    build_packed_feature_table,
    filter_training_rows,
)
from shelfcast.plans.saving import encoded_rows
from shelfcast.settings import Settings
from shelfcast.sources.encoded import EncodedRows

PRODUCT_CODES = [f"{name}_code" for name in PRODUCT_COLUMNS]


def build_training_set(
    panel: Panel,
    blocks: Blocks | None = None,
    stores: Collection[str] | None = None,
    load_features: Callable[[Sequence[str] | None], DataFrame] | None = None,
    unchanged_stores: Collection[str] = (),
) -> TrainingSet:
    """Build the training set for one model per store in ``stores`` (default: all). Validation days are trained on too.

    Each batch of stores builds only its own rows, or reads them with ``load_features``. ``unchanged_stores`` are those
    whose loaded rows are known to match the panel. Without blocks, they are encoded from the panel's packed series,
    which is cheaper.
    """
    settings = panel.settings

    def get_training_rows(store_ids: Collection[str] | None) -> DataFrame:
        if load_features is not None:
            return filter_training_rows(load_features(store_ids), settings)
        store_panel = panel if store_ids is None else panel.of_stores(store_ids)
        return filter_training_rows(
            build_feature_table(store_panel, blocks=blocks), settings
        )

    def get_packed_features(store_ids: Collection[str]) -> PackedFeatures | None:
        if blocks or (
            load_features is not None and not set(store_ids).issubset(unchanged_stores)
        ):
            return None
        return build_packed_feature_table(panel.of_stores(store_ids))

    df = get_training_rows(stores)
    return TrainingSet(
        df,
        model_feature_names(df.columns),
        owner=settings.group,
        valid=f"d > {settings.cutoff_day}",
        label=settings.target,
        owners=panel.stores() if stores is None else sorted(set(stores)),
        rows_of=get_training_rows,
        packed_of=get_packed_features,
        categories=get_input_categories(panel),
        notes={"settings": asdict(settings)},
    )


def encode_training_rows(panel: Panel, codes: DataFrame) -> DataFrame:
    """The training rows with codes in the place of text inputs, and ``in_validation`` on the last training days.

    Products are coded once per series and events once per day, so the long rows are never joined to the codes.
    """
    return _select_numeric_training_rows(
        build_feature_table(_with_codes(panel, codes), carry=PRODUCT_CODES),
        panel.settings,
    )


def encode_rows_for_write(panel: Panel, codes: DataFrame) -> DataFrame | EncodedRows:
    """Return the output of ``encode_training_rows`` in the form that a ``StoreTable`` writes fastest."""
    settings = panel.settings
    df = encode_training_rows(panel, codes)
    packed = build_packed_feature_table(_with_codes(panel, codes), carry=PRODUCT_CODES)
    if packed is None:
        return df
    numeric_features = replace(
        packed,
        series=packed.series.drop(*PRODUCT_COLUMNS).withColumnsRenamed(
            dict(zip(PRODUCT_CODES, PRODUCT_COLUMNS))
        ),
        days=packed.days.append_column(
            "in_validation", pc.greater(packed.days["d"], settings.cutoff_day)
        ),
        rest=(
            None
            if packed.rest is None
            else _select_numeric_training_rows(packed.rest, settings)
        ),
    )
    return encoded_rows(numeric_features, df.schema)


def _with_codes(panel: Panel, codes: DataFrame) -> Panel:
    """The panel whose series have ``PRODUCT_CODES``, and whose calendar has codes in the place of its events."""
    days = attach_codes(panel.calendar.days, "d", codes, EVENT_COLUMNS).drop(
        *EVENT_COLUMNS
    )
    return replace(
        panel,
        series=attach_codes(panel.series, "id", codes, PRODUCT_COLUMNS),
        calendar=replace(
            panel.calendar,
            days=days.withColumnsRenamed(
                {f"{name}_code": name for name in EVENT_COLUMNS}
            ),
        ),
    )


def _select_numeric_training_rows(features: DataFrame, settings: Settings) -> DataFrame:
    return filter_training_rows(features, settings).selectExpr(
        *spine_columns(settings),
        f"d > {settings.cutoff_day} AS in_validation",
        *(
            f"{name}_code AS {name}" if name in PRODUCT_COLUMNS else name
            for name in builtin_feature_names(settings)
        ),
    )
