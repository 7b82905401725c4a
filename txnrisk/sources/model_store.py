"""Tree-model bundles: registry row plus node table, loaded once per job.

A bundle holds the trees of one model version in flat arrays, its
``base_score`` (prior probability, whose logit is the margin offset), the
ordered model inputs (``feature_cols``) and the type code list. Model
tables have a fixed size that does not grow with the data, and loading
checks that bound before anything reaches the driver.

Split convention: the input is rounded to float32 and goes to ``yes_node``
when strictly below ``threshold``, else ``no_node``; null or NaN goes to
``missing_node``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A bundle larger than this is refused rather than collected to the driver.
MAX_MODEL_NODES = 2_000_000

REGISTRY_COLUMNS = (
    "model_version", "model_name", "stage", "created_at", "n_trees", "max_depth",
    "learning_rate", "base_score", "scale_pos_weight", "feature_cols", "type_codes",
)
NODE_COLUMNS = (
    "model_version", "tree", "node", "feature", "threshold", "yes_node", "no_node",
    "missing_node", "leaf_value",
)


@dataclass(frozen=True)
class ModelBundle:
    """One tree-ensemble model version in array form."""

    model_version: int
    stage: str
    base_score: float
    feature_cols: tuple[str, ...]
    type_codes: tuple[str, ...]
    # Node arrays, indexed by global node position; children are global positions.
    feature_index: np.ndarray   # int32, -1 at a leaf
    threshold: np.ndarray       # float32
    yes: np.ndarray             # int32
    no: np.ndarray              # int32
    missing: np.ndarray         # int32
    leaf: np.ndarray            # float64, 0 at a split
    roots: np.ndarray           # int32, global position of node 0 of each tree
    max_depth: int

    @property
    def n_trees(self) -> int:
        return int(self.roots.shape[0])

    @property
    def n_nodes(self) -> int:
        return int(self.leaf.shape[0])

    @property
    def margin_offset(self) -> float:
        return math.log(self.base_score / (1.0 - self.base_score))


def _pick_registry_row(registry: DataFrame, stage: str | None, version: int | None):
    rows = registry
    if version is not None:
        rows = rows.filter(F.col("model_version") == version)
    elif stage is not None:
        rows = rows.filter(F.col("stage") == stage)
    else:
        rows = rows.orderBy(F.col("model_version").desc()).limit(1)
    picked = rows.select(*REGISTRY_COLUMNS).limit(2).collect()
    if not picked:
        raise LookupError(f"no registered model for stage={stage!r} version={version!r}")
    if len(picked) > 1:
        raise LookupError(f"more than one registered model for stage={stage!r}")
    return picked[0]


def bundle_from_rows(meta, node_rows) -> ModelBundle:
    """Build the array form from a registry row and the version's node rows.

    The walk is total even on a damaged bundle: a split whose feature is
    null or unknown reads a missing input (index ``len(feature_cols)``), a
    null threshold is never "strictly below", and a child or root that does
    not exist leads to a leaf worth 0 (the last array position).
    :func:`txnrisk.operators.models.bundle_summary` reports such bundles as
    incomplete.
    """
    feature_cols = tuple(meta["feature_cols"])
    position = {name: i for i, name in enumerate(feature_cols)}
    missing_input = len(feature_cols)
    ordered = sorted(node_rows, key=lambda r: (r["tree"], r["node"]))
    index = {}
    for r in ordered:
        index.setdefault((r["tree"], r["node"]), len(index))
    n = len(index) + 1
    zero_leaf = n - 1
    feature_index = np.full(n, -1, dtype=np.int32)
    threshold = np.full(n, np.nan, dtype=np.float32)
    yes = np.full(n, zero_leaf, dtype=np.int32)
    no = np.full(n, zero_leaf, dtype=np.int32)
    missing = np.full(n, zero_leaf, dtype=np.int32)
    leaf = np.zeros(n, dtype=np.float64)
    seen = set()
    for r in ordered:
        key = (r["tree"], r["node"])
        if key in seen:
            continue
        seen.add(key)
        i = index[key]
        if r["leaf_value"] is not None:
            leaf[i] = r["leaf_value"]
            yes[i] = no[i] = missing[i] = i
            continue
        feature_index[i] = position.get(r["feature"], missing_input)
        if r["threshold"] is not None:
            threshold[i] = np.float32(r["threshold"])
        tree = r["tree"]
        yes[i] = index.get((tree, r["yes_node"]), zero_leaf)
        no[i] = index.get((tree, r["no_node"]), zero_leaf)
        missing[i] = index.get((tree, r["missing_node"]), zero_leaf)
    yes[zero_leaf] = no[zero_leaf] = missing[zero_leaf] = zero_leaf
    trees = sorted({r["tree"] for r in ordered})
    roots = np.array([index.get((t, 0), zero_leaf) for t in trees], dtype=np.int32)
    return ModelBundle(
        model_version=int(meta["model_version"]), stage=meta["stage"],
        base_score=float(meta["base_score"]), feature_cols=feature_cols,
        type_codes=tuple(meta["type_codes"]), feature_index=feature_index,
        threshold=threshold, yes=yes, no=no, missing=missing, leaf=leaf, roots=roots,
        max_depth=_depth(feature_index, yes, no, missing, roots),
    )


def _depth(feature_index, yes, no, missing, roots) -> int:
    """Most splits on any path from a root to a leaf."""
    depth = 0
    frontier = set(int(r) for r in roots)
    seen = set()
    while frontier and depth <= len(feature_index):
        splits = [g for g in frontier if feature_index[g] >= 0 and g not in seen]
        if not splits:
            break
        seen.update(splits)
        depth += 1
        frontier = {int(c) for g in splits for c in (yes[g], no[g], missing[g])}
    return depth


def load_bundle(registry: DataFrame, nodes: DataFrame, stage: str | None = None,
                version: int | None = None) -> ModelBundle:
    """Load one model version: by ``version``, else by ``stage``, else the latest.

    Raises ``LookupError`` when no such model is registered.
    """
    meta = _pick_registry_row(registry, stage, version)
    version_nodes = nodes.filter(F.col("model_version") == meta["model_version"]).select(*NODE_COLUMNS)
    node_rows = version_nodes.limit(MAX_MODEL_NODES + 1).collect()
    if len(node_rows) > MAX_MODEL_NODES:
        raise ValueError(f"model {meta['model_version']} exceeds {MAX_MODEL_NODES} nodes")
    if not node_rows:
        raise LookupError(f"model {meta['model_version']} has no nodes")
    return bundle_from_rows(meta, node_rows)


def save_bundle(registry: DataFrame, nodes: DataFrame, version: int, path: str,
                mode: str = "errorifexists") -> None:
    """Write one version's registry row and node table under ``path``.

    Thresholds stay FLOAT and leaf values DOUBLE, so a round trip changes
    no split or leaf.
    """
    registry.filter(F.col("model_version") == version).select(*REGISTRY_COLUMNS) \
        .coalesce(1).write.mode(mode).parquet(f"{path}/registry")
    nodes.filter(F.col("model_version") == version).select(*NODE_COLUMNS) \
        .coalesce(1).write.mode(mode).parquet(f"{path}/nodes")


def load_saved_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load a bundle written by :func:`save_bundle`."""
    registry = spark.read.parquet(f"{path}/registry")
    nodes = spark.read.parquet(f"{path}/nodes")
    return load_bundle(registry, nodes, version=None)
