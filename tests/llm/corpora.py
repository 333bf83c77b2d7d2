"""Small test corpora and helpers. All texts are synthetic, and the unusual ones are deliberate edge cases."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\n\v\f\r",
        "\0",
        "a\0b",
        "x",
        "12 34",
        "?!",
        "  two  spaces   ",
        "line\r\nbreak\n\n",
    ),
    *("Ünï ÇÖdé ß İ ΣΑΣ", "漢字かな한글", "🏠 👩\u200d👩\u200d👧"),
    *("e\u0301 J\u030c \u0301", "no\u00a0break\u2028\x85", "\U0010ffff\ufeff"),
    *(
        "it's DON'T we'll",
        "<|endoftext|> <s> <unk> <|ENDOFTEXT|>",
        "a.,b!c?.d",
        "a" * 700,
        "ab " * 400,
    ),
]
# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "original",
        "score",
        "ids",
        "kept",
        "salt",
        "rank",
        "digest",
        "spans",
        "found",
        "names",
        "row_no",
    ),
    *(
        "n_hit",
        "n_tokens",
        "replacements",
        "kept_bytes",
        "lang_pred",
        "offset",
        "text_sha256",
        "a.b",
        "c`d",
    ),
)


def create_df(
    spark, rows: list[tuple], schema: str = DOCUMENT_SCHEMA, partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, schema).coalesce(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def assert_input_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and only the conflicting input columns listed in ``overwritten`` changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.toArrow().to_pylist()
    assert rows and all(
        (row[name] == "mine") != (name in overwritten)
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ne su ra to pé"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = words(rng, 1)[0]
    return edited


def edge_case_documents(first_id: int = 0) -> list[tuple]:
    return list(enumerate(EDGE_CASE_TEXTS, first_id))


def read_sample_documents(corpus_dir: str) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    return sorted(zip(*table.to_pydict().values()))


def write_corpus(corpus_dir: Path, documents=(), benchmark=(), labels=()) -> str:
    """Write documents (doc_id, text), benchmark items (item_id, text) and labels (doc_id, toxic) as Parquet."""
    corpus_dir.mkdir(parents=True, exist_ok=True)
    string, int64 = pa.string(), pa.int64()
    tables = {
        "documents": (
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
            documents,
        ),
        "benchmark": ({"item_id": int64, "text": string}, benchmark),
        "labels": (
            {"doc_id": int64, "toxic": pa.int32(), "quality": pa.int32()},
            labels,
        ),
    }
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
