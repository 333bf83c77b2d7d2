"""Queries that apply each operator to a corpus folder's full ``documents`` table and return one row per document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    length,
    sha2,
    size,
)

from tillhouse.llm import sentence_pieces
from tillhouse.llm.corpus import in_fold, read_table, text_as_bytes, tokenizer_file
from tillhouse.llm.decontamination import find_benchmark_passages
from tillhouse.llm.exact_dedup import mark_duplicates
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.language_mixture import LanguageModel
from tillhouse.llm.suffix_dedup import remove_duplicate_substrings
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import TokenFiles
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.session import scratch_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# (fold index, number of folds) for the fold held out from training for evaluation.
TOXICITY_HOLDOUT = (0, 5)
LANGUAGE_HOLDOUT = (2, 4)
SECRET_CONFIG_KEY = "spark.tillhouse.surrogates.secret"
INSECURE_DEMO_KEY = "a key for trying things out, which protects nothing"


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count, per document, the words covered by 10-grams from ``benchmark`` and the benchmark items matched."""
    matches_df = find_benchmark_passages(
        _read_texts(spark, source), read_table(spark, source, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def pseudonymised_texts(spark: SparkSession, source: str) -> DataFrame:
    """Replace PII with surrogate values. Uses an insecure demo key unless the session sets ``SECRET_CONFIG_KEY``."""
    replaced_df = replace_personal_data(
        _read_texts(spark, source),
        spark.conf.get(SECRET_CONFIG_KEY, INSECURE_DEMO_KEY).encode(),
    )
    kinds = array_join(array_sort(array_distinct("replacements.kind")), ",")
    n_replaced = size("replacements").cast("long")
    return replaced_df.select(
        "doc_id", "text", n_replaced.alias("n_replaced"), kinds.alias("kinds")
    )


def train_toxicity(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on the corpus's ``labels`` table, excluding the holdout fold."""
    train_labels_df = read_table(spark, source, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    return ToxicityModel.fit(_read_texts(spark, source), train_labels_df)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels of ``held_out`` documents are excluded from training."""
    scored_df = train_toxicity(spark, source).score(_read_texts(spark, source))
    return scored_df.select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("clauses").cast("long").alias("n_clauses"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's dominant language and its share. ``held_out`` documents are excluded from training."""
    model = LanguageModel.fit(
        read_table(spark, source, "documents").filter(~in_fold(*LANGUAGE_HOLDOUT))
    )
    return model.predict(_read_texts(spark, source)).select(
        "doc_id",
        in_fold(*LANGUAGE_HOLDOUT).alias("held_out"),
        "lang_pred",
        "score",
        "languages",
    )


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    components_df = JaccardJoin(
        _read_texts(spark, source), shingle_words=3, threshold=0.9
    ).components()
    return components_df.select("doc_id", "n_shingles", "component_id")


def piece_ids(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(_read_texts(spark, source), tokenizer_dir)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each row with SentencePiece and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trips``."""
    encoded_df = sentence_pieces.encode(
        docs.select("doc_id", "text"), tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trips"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return removal statistics per document."""
    return remove_duplicate_substrings(_read_texts(spark, source)).select(
        "doc_id",
        length(text_as_bytes()).cast("long").alias("n_bytes"),
        (length(text_as_bytes()) - length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's SentencePiece tokens under both the best unigram segmentation and BPE."""
    return count_tokens(
        _read_texts(spark, source), tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir)
    ).drop("text")


def stored_tokens(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files to ``target``, then read back each document's offset, length and checksum."""
    files = TokenFiles(spark, target or scratch_folder(spark, "tokens"))
    files.write(
        _read_texts(spark, source),
        tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        uncased_words=True,
    )
    return files.documents(as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return mark_duplicates(_read_texts(spark, source), ["doc_id"])


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")
