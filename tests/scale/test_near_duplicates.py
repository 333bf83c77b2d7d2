from tests.support.rows import assert_same_rows
from tillhouse import schemas
from tillhouse.plans.customers.identity import find_near_duplicates
from tillhouse.session import materialize


def test_near_duplicate_detection_does_not_broadcast(spark, stored_plans):
    # These names are synthetic.
    rows = [
        (key, "Ana", name, None, None, "01")
        for key, name in enumerate(["Lee", "Lea", "lee", "Moor"])
    ]
    matches_df = materialize(
        find_near_duplicates(spark.createDataFrame(rows, schemas.ddl(schemas.CUSTOMER)))
    )
    assert_same_rows(matches_df, [(0, 1, 1), (0, 2, 0), (1, 2, 1)])
    assert "Broadcast" not in "".join(stored_plans)
