"""Base class for models that are trained once and reused for scoring."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.versioned import VersionedTable


class StoredModel(ABC):
    """A model persisted as tables under a path, so training and scoring can run as separate jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> VersionedTable:
        """Return the named model table. Each training run adds a new version."""
        return VersionedTable(self.spark, f"{self.path}/{name}")

    @abstractmethod
    def examples(self, bronze_df: DataFrame) -> DataFrame:
        """Transform bronze rows into the input for `fit` and `predict`."""

    @abstractmethod
    def fit(self, examples_df: DataFrame) -> None:
        """Train on the examples and persist the model."""

    @abstractmethod
    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add the persisted model's predictions to each example."""
