import random
from collections import Counter

import pytest
from pyspark.sql.functions import udf

from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_df,
    edge_case_documents,
    read_sample_documents,
    with_conflicting_columns,
    words,
)
from tests.support.rows import assert_same_rows, collect_rows
from tillhouse.llm import fingerprints
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.queries import similar_documents


@pytest.fixture(scope="module")
def documents():
    """A large near-duplicate cluster, a chain of edits, texts sharing a passage, exact duplicates and edge cases."""
    rng = random.Random(0)
    cluster_base = words(rng, 120)
    edit_chain = [words(rng, 90)]
    passage = words(rng, 60)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = (
        [apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(90)]
        + edit_chain
        + [edit_chain[3]] * 3
    )
    texts += [passage + words(rng, rng.randint(0, 30)) for _ in range(30)]
    texts += [words(rng, rng.randint(1, 12), "a") for _ in range(60)]
    ids = rng.sample(range(-500, 500), len(texts))
    return [
        *zip(ids, map(" ".join, texts)),
        *edge_case_documents(2**62),
        (600, "X"),
        (601, "12\t34"),
        (602, "12"),
    ]


def drop_class_id(components):
    return components.drop("class_id")


def test_sample_matches_brute_force(spark, tiny_shop):
    expected = brute_force.jaccard_components(read_sample_documents(tiny_shop), 3, 0.9)
    assert_same_rows(similar_documents(spark, tiny_shop), expected)


def test_tiled_join_finds_all_similar_pairs(strained_spark, documents):
    join = JaccardJoin(
        with_conflicting_columns(create_df(strained_spark, documents)),
        3,
        0.8,
        tile_shingles=8000,
    )
    components = collect_rows(join.link_counts())
    links = brute_force.jaccard_pairs(documents, 3, 0.8)
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    expected = [
        (*row, degrees[row[0]])
        for row in brute_force.jaccard_components(documents, 3, 0.8)
    ]
    assert_same_rows([(*row[:3], row[4]) for row in components], expected)
    class_ids = {row[3] for row in components}
    assert_same_rows(
        join.links(),
        [
            (*pair, jaccard)
            for pair, jaccard in links.items()
            if class_ids.issuperset(pair)
        ],
    )


def test_nondeterministic_partitioning_matches_brute_force(spark, documents):
    random_key_udf = udf(
        lambda: random.SystemRandom().randrange(100), "int"
    ).asNondeterministic()
    shuffled_df = (
        create_df(spark, documents)
        .withColumn("to", random_key_udf())
        .repartition(3, "to")
    )
    expected = brute_force.jaccard_components(documents, 5, 0.8)
    assert_same_rows(drop_class_id(JaccardJoin(shuffled_df).components()), expected)


def test_threshold_is_inclusive_and_ids_may_be_null_or_duplicated(spark):
    letters = "a b c d e f g h i j".split()
    long_doc = [f"w{i}" for i in range(200_000)]
    docs = [
        (5, " ".join(letters)),
        (None, " ".join(letters[1:])),
        (6, " ".join(letters[:8])),
        (6, "other"),
    ]
    docs += [
        (None, "alone"),
        (8, "twice"),
        (8, "twice"),
        (10, " ".join(long_doc)),
        (9, " ".join(long_doc[:180_000])),
    ]
    expected = [
        (5, 10, 5),
        (None, 9, 5),
        (6, 8, 6),
        (6, 1, 6),
        (None, 1, None),
        (8, 1, 8),
        (8, 1, 8),
    ]
    result_df = drop_class_id(JaccardJoin(create_df(spark, docs), 1, 0.9).components())
    assert_same_rows(result_df, [*expected, (10, 200_000, 9), (9, 180_000, 9)])


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(create_df(spark, [])).components().isEmpty()


def test_multi_hop_shingle_counting_matches_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "FAN_OUT", 3)
    result_df = drop_class_id(JaccardJoin(create_df(spark, documents)).components())
    assert_same_rows(result_df, brute_force.jaccard_components(documents, 5, 0.8))
