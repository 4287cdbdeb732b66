"""DuckDB reference queries for the jobs that inspect and evaluate deployed models."""

from shelfcast.jobs.shared_sql import (
    FEATURES,
    FEATURE_NAMES_BY_BLOCK,
    TREE_NODES,
    tree_traversal_query,
    names,
    scoring_query,
)

_HISTORY = "(SELECT * FROM features WHERE d <= 1913)"
_TRAINING = "(SELECT * FROM features WHERE d <= 1913 AND sales >= 0)"
_VALIDATION = "(SELECT * FROM features WHERE d BETWEEN 1886 AND 1913 AND sales >= 0)"

MODEL_SUMMARY = f"""
WITH {FEATURES}, {TREE_NODES},
sizes AS (
    SELECT store_id, count(DISTINCT tree_no)::INT AS n_trees, count(*)::INT AS n_nodes,
           (count(*) - count(feature))::INT AS n_leaves, max(node_depth) AS max_depth,
           count(DISTINCT feature)::INT AS n_inputs
    FROM store_trees GROUP BY store_id
)
SELECT sizes.*, count(prediction) AS n_scored, coalesce(sum(prediction), 0) AS total_prediction
FROM sizes LEFT JOIN ({scoring_query("(SELECT * FROM features WHERE d = 1914)")}) USING (store_id) GROUP BY ALL
"""

MODEL_INTEGRITY = f"""
WITH {FEATURES}, {TREE_NODES},
of_nodes AS (
    SELECT n.store_id, count(*) AS nodes,
           count(*) FILTER (n.feature IS NOT NULL AND (l.node_id IS NULL OR r.node_id IS NULL)) AS childless,
           count(*) FILTER (n.feature IS NOT NULL AND n.threshold IS NULL AND n.left_values IS NULL) AS untested,
           count(*) FILTER (n.feature IS NULL AND n.leaf_value IS NULL) AS valueless
    FROM nodes n LEFT JOIN nodes l ON l.node_id = n.left_id LEFT JOIN nodes r ON r.node_id = n.right_id GROUP BY ALL
),
of_rows AS (
    SELECT store_id, count(DISTINCT (id, d)) AS scored, count(DISTINCT (id, d)) FILTER (cut_short) AS cut
    FROM {_VALIDATION} LEFT JOIN ({tree_traversal_query(_VALIDATION, "id, d, store_id")}) USING (id, d, store_id) GROUP BY ALL
)
SELECT store_id, coalesce(nodes, 0) AS n_nodes, coalesce(childless, 0) AS childless_splits,
       coalesce(untested, 0) AS untested_splits, coalesce(valueless, 0) AS valueless_leaves,
       coalesce(scored, 0) AS n_rows, coalesce(cut, 0) AS rows_cut_short
FROM of_nodes FULL JOIN of_rows USING (store_id)
"""

SCORED_HISTORY = f"WITH {FEATURES}, {TREE_NODES} {scoring_query(_HISTORY)}"

ERRORS_BY_TREE = f"""
WITH {FEATURES}, {TREE_NODES}
SELECT store_id, tree_no, count(*) AS n_train, count(*) FILTER (d >= 1886) AS n_valid,
       sqrt(avg(error ** 2)) AS train_rmse, sqrt(avg(error ** 2) FILTER (d >= 1886)) AS valid_rmse
FROM (
    SELECT store_id, tree_no, d, exp(sum(leaf_value) OVER (PARTITION BY row_key ORDER BY tree_no)) - sales AS error
    FROM ({tree_traversal_query(_TRAINING, "row_number() OVER () AS row_key, d, store_id, sales")})
)
GROUP BY store_id, tree_no
"""

WORST_SERIES = f"""
WITH {FEATURES}, {TREE_NODES}
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY round(rmse, 6) DESC, id))::INT AS place,
       * EXCLUDE (store_id)
FROM (
    SELECT store_id, id, count(*)::INT AS n_days, sum(sales)::BIGINT AS total_sales,
           sum(prediction) AS total_prediction, sqrt(avg((prediction - sales) ** 2)) AS rmse
    FROM ({scoring_query(_VALIDATION)}) GROUP BY ALL
)
QUALIFY place <= 10
"""

FEATURE_USAGE = f"""
WITH {FEATURES}, {TREE_NODES},
visits AS (
    SELECT node_id, count(*) AS visits, count(*) FILTER (on_null) AS null_visits
    FROM (SELECT unnest(tests, recursive := true) FROM ({tree_traversal_query(_HISTORY, "store_id")})) GROUP BY node_id
)
SELECT store_id, feature, count(*)::INT AS n_splits, coalesce(sum(visits), 0)::BIGINT AS n_visits,
       coalesce(sum(null_visits), 0)::BIGINT AS n_null_visits, (count(*) - count(visits))::INT AS n_unreached
FROM store_trees LEFT JOIN visits USING (node_id) WHERE feature IS NOT NULL GROUP BY ALL
"""

_ABLATED_FEATURES = [
    f"if(block = '{block}', NULL, {name}) AS {name}"
    for block, feature_names in FEATURE_NAMES_BY_BLOCK.items()
    for name in feature_names
]
_ABLATION_VARIANTS = f"""(
    SELECT * REPLACE ({names(_ABLATED_FEATURES)}) FROM (SELECT *, unnest({["none", *FEATURE_NAMES_BY_BLOCK]}) AS block FROM {_VALIDATION})
)"""

BLOCK_ABLATION = f"""
WITH {FEATURES}, {TREE_NODES}
SELECT store_id, block, count(*) AS n_rows, sqrt(avg((prediction - sales) ** 2)) AS rmse,
       sum(prediction) AS total_prediction
FROM ({scoring_query(_ABLATION_VARIANTS, "id, d, store_id, sales, block")}) GROUP BY ALL
"""
