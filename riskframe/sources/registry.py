"""Model registry backed by small Parquet tables, with an append-only history of versions and decisions."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.cleaning import FillValues
from riskframe.operators.encoding import KeptCategories
from riskframe.operators.ensembles import Ensemble
from riskframe.operators.scoring import StoredModel
from riskframe.policy import APPROVED, FLAGGED_SCORES, PENDING, REJECTED
from riskframe.runtime import collect_small, create_local_table
from riskframe.schemas import MODEL_PACKAGES, MODEL_TREES, to_ddl
from riskframe.sources import files
from riskframe.sources.models import ModelNotFoundError, select_model, build_trees_table

_TABLE_SCHEMAS = {
    "packages": to_ddl(MODEL_PACKAGES),
    "trees": to_ddl(MODEL_TREES),
    "features": "model_name string, features array<string>, kept_categories map<string, array<string>>",
    "decisions": "model_version bigint, decision string, decided_at timestamp",
}


class Registry:
    """Single-writer registry of versioned models under ``root``. Jobs register models; only ``decide`` approves."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def packages(self) -> DataFrame:
        """Return one row per model version, with the approval status from its latest decision."""
        decisions_df = self._read("decisions")
        latest_df = decisions_df.groupBy("model_version").agg(
            F.max_by("decision", "decided_at").alias("decision")
        )
        packages_df = self._read("packages").join(latest_df, "model_version", "left")
        return packages_df.withColumn(
            "approval_status", F.coalesce("decision", "approval_status")
        ).drop("decision")

    def trees(self) -> DataFrame:
        """Return the trees of all stored models, including unregistered ones."""
        return self._read("trees")

    def adopt(self, packages_df: DataFrame, trees_df: DataFrame | None = None) -> None:
        """Import an existing registry, skipping packages whose version is already registered."""
        if trees_df is not None:
            self.store_trees(trees_df)
        self._append(
            packages_df.join(self._read("packages"), "model_version", "left_anti"),
            "packages",
        )

    def store_trees(self, trees_df: DataFrame) -> None:
        """Store the models from a ``model_trees`` table for later registration."""
        self._replace_models(trees_df, "trees")

    def store(
        self,
        name: str,
        ensemble: Ensemble,
        features: Sequence[str],
        kept_categories: KeptCategories | None = None,
    ) -> None:
        """Store a model with its own feature order and rare-category grouping for later registration."""
        self.store_trees(build_trees_table(self.spark, {name: ensemble}).coalesce(1))
        layout = name, list(features), dict(kept_categories or {})
        self._replace_models(
            create_local_table(self.spark, [layout], _TABLE_SCHEMAS["features"]),
            "features",
        )

    def register(self, models: Mapping[str, FillValues]) -> None:
        """Assign the next version numbers to unregistered models in name order, marking them as pending approval."""
        existing_packages = collect_small(self._read("packages"), "model versions")
        new_names = sorted(
            set(models) - {package.model_name for package in existing_packages}
        )
        next_version = (
            max((package.model_version for package in existing_packages), default=0) + 1
        )
        rows = [
            (
                version,
                name,
                PENDING,
                datetime.now(UTC),
                *(models[name].get(score) for score in FLAGGED_SCORES),
            )
            for version, name in enumerate(new_names, next_version)
        ]
        if rows:
            self._append(
                create_local_table(
                    self.spark, rows, _TABLE_SCHEMAS["packages"]
                ).coalesce(1),
                "packages",
            )

    def package_of(self, name: str) -> Row | None:
        """Return a model's package, or None if the model is not registered."""
        return self.packages().filter(F.col("model_name") == name).first()

    def decide(self, version: int, approve: bool) -> None:
        """Record a manual approval or rejection of a model version."""
        if self._read("packages").filter(F.col("model_version") == version).isEmpty():
            raise ModelNotFoundError(f"the registry has no version {version}")
        decision = version, APPROVED if approve else REJECTED, datetime.now(UTC)
        self._append(
            create_local_table(self.spark, [decision], _TABLE_SCHEMAS["decisions"]),
            "decisions",
        )

    def load(self, status: str = APPROVED) -> StoredModel:
        """Load the latest model version with the given status. Raises ``ModelNotFoundError`` if there is none."""
        model = select_model(self.packages(), self.trees(), status)
        layout = (
            self._read("features").filter(F.col("model_name") == model.name).first()
        )
        return (
            replace(
                model,
                features=layout.features,
                kept_categories=layout.kept_categories or {},
            )
            if layout
            else model
        )

    def _read(self, table_name: str) -> DataFrame:
        path = f"{self.root}/{table_name}"
        if not files.exists(self.spark, path):
            return create_local_table(self.spark, [], _TABLE_SCHEMAS[table_name])
        return self.spark.read.schema(_TABLE_SCHEMAS[table_name]).parquet(path)

    def _append(self, df: DataFrame, table_name: str) -> None:
        df.write.mode("append").parquet(f"{self.root}/{table_name}")

    def _replace_models(self, df: DataFrame, table_name: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("model_name").parquet(f"{self.root}/{table_name}")
