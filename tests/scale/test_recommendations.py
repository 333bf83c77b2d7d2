import re
from contextlib import suppress
from pathlib import Path

from pyspark.ml.recommendation import ALS

from tillhouse.plans.models.recommendations import (
    FACTORS,
    PASSES,
    assign_taste_clusters,
    recommend,
)


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def test_als_training_does_not_retain_shuffle_files_for_every_iteration(
    spark, monkeypatch
):
    before = get_shuffle_file_sizes(spark)
    after = {}
    original_fit = ALS.fit

    def fit_and_record_shuffle_sizes(als, ratings_df):
        model = original_fit(als, ratings_df)
        after.update(get_shuffle_file_sizes(spark))
        return model

    monkeypatch.setattr(ALS, "fit", fit_and_record_shuffle_sizes)
    assign_taste_clusters(
        spark.range(15_000).selectExpr(
            "id div 3 AS customer_id", "id * 7 % 50 AS product_id"
        ),
        1,
    )
    bytes_per_iteration = 5000 * FACTORS * 4
    assert (
        0
        < sum(size for path, size in after.items() if path not in before)
        < PASSES / 2 * bytes_per_iteration
    )


def test_recommendation_candidates_are_not_broadcast(spark, stored_plans):
    order_items_df = spark.range(12).selectExpr(
        "id div 3 AS customer_id", "id % 7 AS product_id"
    )
    assert recommend(order_items_df, places=2, tastes=1).count() == 8
    assert set(re.findall(r"(\w+Join) \[taste#", "".join(stored_plans))) == {
        "SortMergeJoin"
    }
