import pytest

from shelfcast.columns import (
    builtin_feature_names,
    model_feature_names,
    numeric_feature_names,
)
from shelfcast.settings import DEFAULTS, Boosting, Settings


def test_default_model_has_88_features_including_81_numeric():
    assert len(set(builtin_feature_names(DEFAULTS))) == 88
    assert len(numeric_feature_names(DEFAULTS)) == 81


def test_model_features_exclude_key_label_and_passthrough_columns():
    assert model_feature_names(
        ["id", "d", "store_id", "state_id", "sales", "__date", "b", "a"]
    ) == ["b", "a"]


def test_horizon_and_cutoff_are_relative_to_last_training_day():
    settings = DEFAULTS.as_of(1941)
    assert (
        settings.cutoff_day,
        settings.end_day,
        settings.recent_reach,
        settings.reach,
    ) == (1913, 1969, 73, 207)


@pytest.mark.parametrize(
    ("changes", "problem"),
    [
        ({"base_shift": 27}, "smaller than the horizon"),
        ({"tail_days": 72}, "73 days"),
        ({"first_day": -1}, "between"),
    ],
)
def test_rejects_settings_with_insufficient_forecast_history(changes, problem):
    with pytest.raises(ValueError, match=problem):
        Settings(**changes)


@pytest.mark.parametrize(
    "changes", [{"power": 2.0}, {"max_bins": 256}, {"rounds": 0}, {"row_fraction": 0.0}]
)
def test_rejects_invalid_boosting_hyperparameters(changes):
    with pytest.raises(ValueError):
        Boosting(**changes)
