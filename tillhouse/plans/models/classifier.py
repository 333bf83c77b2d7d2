"""A logistic regression classifier that is saved to the warehouse after training and loaded for scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from tillhouse.session import materialize
from tillhouse.sinks.commits import CommitFolder
from tillhouse.sinks.warehouse import Warehouse


class StoredClassifier:
    """Binary classifier over ``features``, which must be non-null numeric expressions."""

    def __init__(self, warehouse: Warehouse, name: str, features: Sequence[Column]):
        self._folder = CommitFolder(warehouse.spark, f"{warehouse.location}/{name}")
        self._features = [feature.cast("double") for feature in features]

    def train(self, df: DataFrame, label_column: str) -> "StoredClassifier":
        """Fit a model and save it, replacing the previous one."""
        labelled_df = df.select(
            array(*self._features).alias("values"),
            col(label_column).cast("int").alias("label"),
        )
        # Add one all-zero example per class (Laplace smoothing) so the fit is well defined with little training data.
        prior_df = df.sparkSession.range(0, 2, 1, 1).select(
            lit([0.0] * len(self._features)), "id"
        )
        training_df = materialize(labelled_df.union(prior_df)).withColumn(
            "features", array_to_vector("values")
        )
        model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5).fit(training_df)
        self._folder.write(lambda folder: model.save(f"{folder}/model"))
        return self

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` predicted by the saved model."""
        model = LogisticRegressionModel.load(f"{self._folder.finished_folder()}/model")
        predictions = model.transform(
            df.withColumn("features", array_to_vector(array(*self._features)))
        )
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias("probability")
        )
