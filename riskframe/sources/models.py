"""Model persistence: fitted model directories and the trees table used to serve registered models."""

from collections.abc import Collection, Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.encoding import FeatureLayout
from riskframe.operators.ensembles import Ensemble, Node
from riskframe.operators.scoring import StoredModel
from riskframe.operators.training import FittedModel
from riskframe.policy import APPROVED, FLAGGED_SCORES
from riskframe.runtime import collect_small, create_local_table, collect_small_arrow
from riskframe.schemas import MODEL_TREES, to_ddl
from riskframe.sources import files
from riskframe.sources.tables import read_table

# Loaded trees are sent to every task. This limit is about 30 MB, or 80 full models of 200 trees each.
MAX_NODES = 1_000_000
_SAVED_MODEL_NAME = "classifier"


class ModelNotFoundError(LookupError):
    """Raised when the requested model is not available."""


def save_model(spark: SparkSession, model: FittedModel, path: str) -> None:
    """Save the trees, then the medians and feature layout. ``fitted.json`` is written last as the commit marker."""
    build_trees_table(spark, {_SAVED_MODEL_NAME: model.classifier}).write.mode(
        "overwrite"
    ).parquet(f"{path}/trees")
    state = {"medians": dict(model.medians), **model.layout.to_document()}
    files.write_document(spark, f"{path}/fitted.json", state)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``save_model`` has completed for ``path``."""
    return files.read_document(spark, f"{path}/fitted.json") is not None


def load_model(spark: SparkSession, path: str) -> FittedModel:
    """Load a model written by ``save_model``."""
    state = files.read_document(spark, f"{path}/fitted.json")
    if state is None:
        raise ModelNotFoundError(f"{path} holds no complete model")
    return FittedModel(
        _load_saved_ensemble(spark, path),
        FeatureLayout.from_document(state),
        state["medians"],
    )


def export_ensemble(spark: SparkSession, model: FittedModel, path: str) -> Ensemble:
    """Load the ensemble saved at ``path`` for the registry. Raises if it does not match ``model``."""
    ensemble = _load_saved_ensemble(spark, path)
    if ensemble != model.classifier:
        raise ModelNotFoundError(f"{path} holds another model")
    return ensemble


def build_trees_table(spark: SparkSession, models: Mapping[str, Ensemble]) -> DataFrame:
    """Build a ``model_trees`` table from ensembles keyed by model name."""
    rows = [
        (name, tree_no, [node._asdict() for node in tree])
        for name, ensemble in models.items()
        for tree_no, tree in enumerate(ensemble.trees)
    ]
    return create_local_table(spark, rows, to_ddl(MODEL_TREES))


def load_ensembles(trees_df: DataFrame, names: Collection[str]) -> dict[str, Ensemble]:
    """Load the named models from a ``model_trees`` table. Raises ``TooLargeError`` above ``MAX_NODES`` nodes."""
    nodes_df = trees_df.filter(F.col("model_name").isin(list(names))).select(
        "model_name", "tree_no", F.posexplode("nodes")
    )
    table = collect_small_arrow(
        nodes_df.select("model_name", "tree_no", "pos", "col.*"),
        "tree nodes",
        MAX_NODES,
    )
    sorted_rows = sorted(zip(*table.to_pydict().values()), key=itemgetter(0, 1, 2))
    models = {
        name: Ensemble(
            tuple(
                tuple(Node(*row[3:]) for row in tree)
                for _, tree in groupby(rows, itemgetter(1))
            )
        )
        for name, rows in groupby(sorted_rows, itemgetter(0))
    }
    if missing_names := set(names) - set(models):
        raise ModelNotFoundError(f"no trees are stored for {sorted(missing_names)}")
    return models


def batch_model_names(
    trees_df: DataFrame, max_nodes: int = MAX_NODES
) -> list[list[str]]:
    """Split the model names in a ``model_trees`` table into batches small enough to load together."""
    node_counts_df = trees_df.groupBy("model_name").agg(F.sum(F.size("nodes")))
    batches, remaining_capacity = [], 0
    for name, node_count in sorted(collect_small(node_counts_df, "stored models")):
        if node_count > remaining_capacity:
            batches.append([])
            remaining_capacity = max_nodes
        batches[-1].append(name)
        remaining_capacity -= node_count
    return batches


def select_model(
    packages_df: DataFrame, trees_df: DataFrame, status: str = APPROVED
) -> StoredModel:
    """Return the latest model version with the given status. Raises ``ModelNotFoundError`` if there is none."""
    package = (
        packages_df.filter(F.col("approval_status") == status)
        .orderBy(F.desc("model_version"))
        .first()
    )
    if package is None:
        raise ModelNotFoundError(f"the registry has no model with the status {status}")
    fill_values = {score: package[f"{score}_fill"] for score in FLAGGED_SCORES}
    name = package.model_name
    return StoredModel(
        package.model_version, name, load_ensembles(trees_df, [name])[name], fill_values
    )


def load_stored_model(
    spark: SparkSession, data_dir: str, status: str = APPROVED
) -> StoredModel:
    """Load the latest model with the given status from the ``model_packages`` and ``model_trees`` tables."""
    packages_df = read_table(spark, data_dir, "model_packages")
    trees_df = read_table(spark, data_dir, "model_trees")
    return select_model(packages_df, trees_df, status)


def _load_saved_ensemble(spark: SparkSession, path: str) -> Ensemble:
    return load_ensembles(
        spark.read.schema(to_ddl(MODEL_TREES)).parquet(f"{path}/trees"),
        [_SAVED_MODEL_NAME],
    )[_SAVED_MODEL_NAME]
