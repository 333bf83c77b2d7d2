"""Learn which words or word prefixes are insults in a corpus from labelled texts."""

import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    arrays_zip,
    col,
    concat,
    count_if,
    desc,
    explode,
    inline,
    lit,
    lower,
    regexp_extract_all,
    substring,
    when,
)

from tillhouse.functions.money import coalesce_zero
from tillhouse.session import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
STEM_LENGTHS = range(3, 17)
# Lift (toxic frequency / clean frequency) that a stem needs to qualify and to get full weight, respectively.
LEAST_LIFT, SURE_LIFT = 10, 100
# Minimum log-likelihood ratio for a stem, equivalent to a chance probability of about one in a million.
MIN_EVIDENCE = 14.0
MAX_STEMS = 50_000


def learn_stems(examples: DataFrame, max_stems: int = MAX_STEMS) -> dict[str, float]:
    """Learn up to ``max_stems`` stems, with weights of at most 1, from ``doc_id``, ``text`` and a boolean ``toxic``.

    A word is counted once per distinct preceding word, so duplicated or repetitive toxic texts do not cause their
    harmless words to be learned as insults.
    """
    words = examples.select(
        "doc_id",
        "toxic",
        regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("word"),
    )
    bigrams = inline(arrays_zip("word", array_prepend("word", "").alias("before")))
    occurrences = words.select("doc_id", "toxic", bigrams).filter(
        col("word").isNotNull()
    )
    contexts = occurrences.groupBy("word", F.hash("before"), "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    toxic_id = when(col("toxic"), col("doc_id"))
    word_stats = materialize(
        contexts.groupBy("word").agg(
            count_if("toxic").alias("n_toxic"),
            count_if(~col("toxic")).alias("n_clean"),
            F.min(toxic_id).alias("first_id"),
            F.max(toxic_id).alias("last_id"),
        )
    )
    total_toxic, total_clean = word_stats.agg(
        coalesce_zero(F.sum("n_toxic")), coalesce_zero(F.sum("n_clean"))
    ).first()
    if not total_toxic or not total_clean:
        return {}
    min_toxic_count = MIN_EVIDENCE / math.log(1 + total_clean / total_toxic)
    candidates = (
        word_stats.withColumn(
            "stem", explode(_candidate_stems(concat("word", lit(" "))))
        )
        .groupBy("stem")
        .agg(
            F.sum("n_toxic").alias("n_toxic"),
            F.sum("n_clean").alias("n_clean"),
            (F.min("first_id") < F.max("last_id")).alias("is_in_several"),
        )
        .filter(col("is_in_several") & (col("n_toxic") >= min_toxic_count))
        .filter(
            col("n_toxic") / total_toxic >= LEAST_LIFT * col("n_clean") / total_clean
        )
        .orderBy(desc("n_toxic"), "stem")
        .limit(max_stems)
    )
    return _select_stems(
        candidates.select("stem", "n_toxic", "n_clean").collect(),
        total_toxic,
        total_clean,
    )


def _candidate_stems(word: Column) -> Column:
    return array_compact(
        array(*[when(F.length(word) >= n, substring(word, 1, n)) for n in STEM_LENGTHS])
    )


def _select_stems(
    candidates: Iterable[tuple[str, int, int]], total_toxic: int, total_clean: int
) -> dict[str, float]:
    """Select the prefix-free set of stems that maximises total evidence, with a ``MIN_EVIDENCE`` penalty per stem.

    This groups the variants of an insult under one stem, unless that stem would match too many harmless words.
    """
    priors = total_toxic / (total_toxic + total_clean), total_clean / (
        total_toxic + total_clean
    )
    descendant_gain, weights = Counter(), {}
    for stem, *counts in sorted(candidates, key=lambda candidate: -len(candidate[0])):
        evidence = sum(
            n * math.log(n / (sum(counts) * prior))
            for n, prior in zip(counts, priors)
            if n
        )
        gain = evidence - MIN_EVIDENCE - descendant_gain[stem]
        if gain > 1e-6:
            lift = (counts[0] / total_toxic) / ((counts[1] + 0.5) / total_clean)
            weights[stem] = min(math.log(max(lift, LEAST_LIFT), SURE_LIFT), 1.0)
            descendant_gain.update(dict.fromkeys(_proper_prefixes(stem), gain))
    return {
        stem: weight
        for stem, weight in weights.items()
        if weights.keys().isdisjoint(_proper_prefixes(stem))
    }


def _proper_prefixes(stem: str) -> list[str]:
    return [stem[:length] for length in range(len(stem))]
