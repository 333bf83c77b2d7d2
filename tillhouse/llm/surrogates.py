"""PII pseudonymization with keyed surrogates. Uses only DataFrame operations, so no Python runs on the executors."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm import entities
from tillhouse.llm.corpus import packed
from tillhouse.llm.surrogate_shapes import (
    keyed_seed,
    generate_surrogate,
    surrogate_given_name,
    apply_original_format,
)
from tillhouse.operators.joins import lookup, union_all
from tillhouse.session import materialize

REPLACEMENTS_TYPE = "array<struct<kind: string, surrogate: string>>"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize ``text`` and add ``replacements``, listing the kind and surrogate of each mention in order.

    Email, IP and MAC addresses, phone, card, bank account and social security numbers, passwords, access keys and
    personal names are replaced with surrogates of the same format and script; names also keep their gender. The
    mapping is one-to-one across the corpus: all mentions of an entity share a surrogate regardless of formatting, and
    distinct entities get distinct surrogates. Surrogates never collide with an entity in the corpus, except for given
    names, which are permuted. Parts of a full name are also replaced where they appear alone in the same text.

    Surrogates are derived from ``key`` and the entity, so they are stable across runs with the same key, except for
    entities that collide in one of the runs. The key is exposed in the query plan, so treat event logs as secrets too.

    Only texts containing a mention are shuffled. All others, including null and empty texts, pass through unchanged.
    Duplicate rows and nulls in other columns are preserved, an existing ``replacements`` column is overwritten, and
    empty input gives empty output. If two entities generate the same surrogate, the one that sorts first keeps it.
    """
    if not key:
        raise ValueError("The key must not be empty")
    has_entity = coalesce(col("text").rlike(entities.ANY_ENTITY), lit(False))
    clean = (
        docs.drop("replacements")
        .filter(~has_entity)
        .withColumn("replacements", array().cast(REPLACEMENTS_TYPE))
    )
    pii_docs = materialize(
        docs.filter(has_entity).select(
            packed(docs, "replacements").alias("row"),
            entities.extract_name_words(col("text")).alias("names"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    mentions = materialize(_extract_mentions(pii_docs))
    replacement_lookup = _build_replacements(
        mentions.filter("is_entity").select("mention", "is_entity").distinct(), key
    )
    change = struct(
        "place",
        coalesce("replacement", "mention").alias("replacement"),
        "kind",
        "surrogate",
    )
    changes = lookup(mentions, replacement_lookup, "mention", "is_entity").groupBy(
        "row_no"
    )
    changes = changes.agg(sort_array(collect_list(change)).alias("changes"))
    unmatched_text = split("row.text", _mention_pattern(), -1)
    segments = zip_with(
        unmatched_text,
        "changes.replacement",
        lambda text, repl: concat_ws("", text, repl),
    )
    entity_changes = F.filter("changes", lambda x: x.kind.isNotNull())
    pseudonymized = pii_docs.join(changes, "row_no").select(
        col("row").withField("text", array_join(segments, "")).alias("row"),
        transform(entity_changes, lambda x: x.dropFields("place", "replacement")).alias(
            "replacements"
        ),
    )
    return clean.union(pseudonymized.select("row.*", "replacements"))


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) a unique ``surrogate``.

    Given names are permuted. All other entities generate candidates in parallel, and retry if theirs collides with an
    original entity, a previously assigned surrogate or the candidate of an entity that sorts earlier.
    """
    kind = col("kind")
    entity = col("entity")
    attempt = col("attempt")
    entities_df = materialize(entities_df.select("kind", "entity").distinct())
    assigned = [
        entities_df.filter(kind == "given_name").withColumn(
            "surrogate", surrogate_given_name(key, entity)
        )
    ]
    pending = entities_df.filter(kind != "given_name")
    reserved = [pending.select("kind", entity.alias("surrogate"))]
    seed = keyed_seed(key, concat_ws(":", kind, attempt, entity))
    candidate = generate_surrogate(kind, entity, col("seed"), attempt).alias(
        "surrogate"
    )
    is_accepted = (
        row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy(entity.asc_nulls_first())
        )
        == 1
    )
    for attempt_no in count():
        seeded = pending.withColumn("attempt", lit(attempt_no)).withColumn("seed", seed)
        candidates = union_all([seeded.select("kind", "entity", candidate), *reserved])
        ranked = materialize(
            candidates.withColumn("wins", is_accepted).filter(entity.isNotNull())
        )
        assigned.append(ranked.filter("wins").drop("wins"))
        reserved.append(assigned[-1].drop("entity"))
        pending = ranked.filter(~col("wins")).select("kind", "entity")
        if pending.isEmpty():
            return union_all(assigned)


def _mention_pattern() -> Column:
    return when(size("names") > 0, entities.STRUCTURED_OR_CAPITALISED).otherwise(
        entities.STRUCTURED_ENTITY
    )


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per match. A capitalized word is an entity only if it is part of a name in the same text."""
    matches = posexplode_outer(
        regexp_extract_all("row.text", _mention_pattern(), 0)
    ).alias("place", "mention")
    names = pii_docs.select(
        "row_no", explode("names").alias("mention"), lit(True).alias("is_name")
    )
    is_entity = coalesce("is_name", ~col("mention").rlike(f"^{entities.NAME_WORD}$"))
    mentions = pii_docs.select("row_no", matches).join(
        names, ["row_no", "mention"], "left"
    )
    return mentions.select("row_no", "place", "mention", is_entity.alias("is_entity"))


def _build_replacements(mentions: DataFrame, key: bytes) -> DataFrame:
    """Add ``kind``, ``surrogate`` and the full ``replacement`` text to each distinct ``mention``."""
    kind, value = col("kind"), col("value")
    parsed = mentions.withColumn("parsed", entities.parse(col("mention"))).select(
        "mention", "is_entity", "parsed.*"
    )
    parsed = materialize(parsed.withColumn("entity", entities.identity(kind, value)))
    assigned = lookup(parsed, assign_surrogates(parsed, key), "kind", "entity")
    formatted = assigned.withColumn(
        "surrogate", apply_original_format(kind, value, col("entity"), col("surrogate"))
    )
    replacement = concat("lead", "surrogate").alias("replacement")
    return formatted.select("mention", "is_entity", "kind", "surrogate", replacement)
