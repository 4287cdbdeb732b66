"""Resumable training runs that persist their models and progress."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.names import alias_expressions
from shelfcast.model.binning import compute_training_bins
from shelfcast.model.boosting import (
    ERROR_METRIC_TYPES,
    NODE_TYPES,
    boost,
    node_ids_per_model,
    waves,
)
from shelfcast.model.models import Models
from shelfcast.model.training_set import TrainingSet
from shelfcast.operators.categories import CATEGORY_KEY, with_codes
from shelfcast.settings import Boosting
from shelfcast.sources import schemas
from shelfcast.sources.tables import StoreTable, Table, digest, repartition_by_store


class ModelFolder:
    """The output tables of a training run.

    Attributes:
        trees: Tree nodes by store. The table metadata holds the ordered ``inputs``, settings and ``complete`` flag.
        codes: Every category of every categorical feature, with its code. Codes are shared by all models.
        errors: Training and validation RMSE per store and tree.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.trees = StoreTable(spark, f"{path}/trees")
        self.codes = Table(spark, f"{path}/codes")
        self.errors = Table(spark, f"{path}/errors")

    def models(self) -> Models:
        """Load the saved models. Fails if the training run is incomplete."""
        return Models.load(self.spark, self.trees.path)

    def error_history(self) -> DataFrame:
        """Return the error metrics after each tree, from each store's latest training wave."""
        ranked_df = self.errors.read().selectExpr(
            "*", "rank() OVER (PARTITION BY store_id ORDER BY wave_no DESC) AS age"
        )
        return ranked_df.filter("age = 1").select(*ERROR_METRIC_TYPES)

    def fit_wave(
        self,
        training_set: TrainingSet,
        sources: Mapping[str, str],
        boosting: Boosting,
        powers: Sequence[float] = (),
    ) -> DataFrame:
        """Fit one wave (a batch of stores, given by ``sources``) and return its tree nodes.

        Bins and trees are saved during training so that an interrupted run can resume.
        """
        wave_id = digest(
            sources, training_set.inputs, training_set.notes, asdict(boosting), powers
        )
        training_subset = training_set.of(list(sources))
        bins_table = self._of_wave(wave_id, "bins")
        if not bins_table.exists():
            bins_table.write(compute_training_bins(training_subset, boosting.max_bins))
        nodes_df, errors_df = boost(
            training_subset,
            bins_table.read(),
            boosting,
            self._of_wave(wave_id, "progress"),
            powers,
        )
        fitted_waves = [*self.errors.notes().get("waves", []), wave_id]
        self.errors.append(
            errors_df.selectExpr("*", f"{len(fitted_waves)} AS wave_no"),
            waves=fitted_waves,
        )
        return nodes_df

    def save_codes(self, extra_categories_df: DataFrame | None) -> None:
        """Assign and save codes for the distinct categories from all waves and ``extra_categories_df``."""
        wave_category_dfs = [
            self._of_wave(wave_id, "bins")
            .read()
            .selectExpr("feature", "explode(categories.text)")
            .toDF(*CATEGORY_KEY)
            for wave_id in self.errors.notes().get("waves", [])
        ]
        if category_dfs := wave_category_dfs + (
            []
            if extra_categories_df is None
            else [extra_categories_df.select(*CATEGORY_KEY)]
        ):
            self.codes.write(
                with_codes(reduce(DataFrame.union, category_dfs).distinct())
            )

    def _of_wave(self, wave_id: str, table_name: str) -> Table:
        return Table(self.spark, f"{self.path}/waves/{wave_id}/{table_name}")


def train_models(
    training_set: TrainingSet,
    boosting: Boosting,
    folder: ModelFolder,
    others: Models | None = None,
    sources: Mapping[str, str] | None = None,
) -> Models:
    """Fit and save a model for every store that has training rows, then load and return the saved models.

    Models are saved after each wave, and stores already in the folder are skipped. If the training set warm-starts
    from existing models, their trees are saved unchanged and the new trees are numbered after them.

    Args:
        others: Fallback models, saved unchanged for stores that get no new model. Defaults to the warm-start models.
        sources: The source data version of each store. If given, models trained on a different version or with
            different settings are refitted. If omitted, a folder created with different settings is rejected.
    """
    run_metadata = {
        "inputs": list(training_set.inputs),
        "boosting": asdict(boosting),
        **training_set.notes,
    }
    if sources is None:
        folder.trees.require_notes(**run_metadata)
        sources = dict.fromkeys(training_set.all_owners, "")
    start = training_set.start
    others = others or training_set.start
    if not folder.trees.has_notes(**run_metadata):
        first_id = (
            others.trees.selectExpr("coalesce(max(node_id) + 1, 0)").first()[0]
            if others
            else 0
        )
        folder.trees.create(
            schemas.to_ddl(NODE_TYPES),
            next_node_id=first_id,
            complete=False,
            **run_metadata,
        )
    stale_stores = folder.trees.stale(sources)
    if folder.trees.notes()["complete"] and not stale_stores:
        return folder.models()

    for stores in waves(stale_stores, boosting):
        first_id = folder.trees.notes()["next_node_id"]
        nodes_df = folder.fit_wave(
            training_set,
            {store: sources[store] for store in stores if store in sources},
            boosting,
        )
        id_exprs = [
            f"{name} + {first_id} AS {name}"
            for name in ("node_id", "left_id", "right_id")
        ]
        nodes_df = nodes_df.selectExpr(
            "* EXCEPT (node_id, left_id, right_id)", *id_exprs
        )
        nodes_df = (
            _append_trees(start, nodes_df, stores) if start else nodes_df
        ).select(*NODE_TYPES)
        progress = {
            "next_node_id": first_id + len(stores) * node_ids_per_model(boosting),
            "complete": False,
        }
        folder.trees.refresh(
            stores, repartition_by_store(nodes_df), sources, **progress
        )
    if others:
        fallback_df = others.trees.filter(
            ~others.trees.store_id.isin(list(folder.trees.stores()))
        )
        aligned_df = folder.trees.read(()).unionByName(
            fallback_df, allowMissingColumns=True
        )
        folder.trees.append(repartition_by_store(aligned_df.select(*NODE_TYPES)))
    folder.save_codes(training_set.categories)
    folder.trees.annotate(complete=True)
    return folder.models()


def compare_powers(
    training_set: TrainingSet,
    boosting: Boosting,
    powers: Sequence[float],
    folder: ModelFolder,
) -> DataFrame:
    """Fit one candidate model per store and Tweedie power, and return the error metrics after each tree.

    All candidates share each pass over the data.
    """
    for stores in list(waves(training_set.all_owners, boosting, len(powers))) or [[]]:
        folder.fit_wave(training_set, dict.fromkeys(stores, ""), boosting, powers)
    return folder.error_history()


def _append_trees(
    start: Models, new_trees_df: DataFrame, stores: Sequence[str]
) -> DataFrame:
    """Union the given stores' warm-start trees with the new trees, renumbered to follow them."""
    initial_trees_df = start.trees.filter(start.trees.store_id.isin(list(stores)))
    last_tree_df = initial_trees_df.groupBy("store_id").agg(
        *alias_expressions(last_tree="max(tree_no)")
    )
    renumbered_df = new_trees_df.join(last_tree_df, "store_id", "left").selectExpr(
        "* EXCEPT (tree_no, last_tree)", "tree_no + coalesce(last_tree, 0) AS tree_no"
    )
    return renumbered_df.unionByName(initial_trees_df, allowMissingColumns=True)
