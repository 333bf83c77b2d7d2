"""Entity resolution: match accounts of the same person or household, using both current and historical versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.functions.text import tidy
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.spelling import find_one_edit_pairs
from tillhouse.operators.versions import distinct_ids
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop

ACCOUNTS_PER_SALT = 200


def _normalize_customers(customers: DataFrame) -> DataFrame:
    columns = ("first_name", "last_name", "address", "zip_code")
    return customers.filter(col("id").isNotNull()).select(
        "id", *[tidy(name).alias(name) for name in columns]
    )


def find_near_duplicates(
    customers: DataFrame, accounts_per_salt: int = ACCOUNTS_PER_SALT
) -> DataFrame:
    """Return id pairs in the same zip code whose names are at most one edit apart, with the edit ``distance``."""
    full_name = concat("first_name", lit(" "), "last_name").alias("name")
    accounts = materialize(
        _normalize_customers(customers).select("id", "zip_code", full_name).distinct()
    ).dropna()
    num_salts = ceil(count("*") / accounts_per_salt).alias("salts")
    names = materialize(
        accounts.groupBy("zip_code", "name").agg(
            count("*").alias("accounts"), num_salts
        )
    )
    exact_matches = names.filter(col("accounts") > 1).select(
        struct("*").alias("a"), struct("*").alias("b")
    )
    matches = exact_matches.unionByName(
        find_one_edit_pairs(names, "zip_code", "name")
    ).select("a.zip_code", "a.name", col("b.name").alias("other_name"), "b.salts")
    # Match distinct names first, then expand to ids. Salting spreads skewed names across tasks.
    # Force sort-merge joins: names are much smaller on disk than in memory, so an automatic broadcast is unsafe.
    left_accounts = lookup(
        accounts, matches.hint("merge"), "zip_code", "name", how="inner"
    ).withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
    right_accounts = lookup(accounts, names.hint("merge"), "zip_code", "name").select(
        "zip_code",
        col("name").alias("other_name"),
        pmod(xxhash64("id"), "salts").alias("salt"),
        col("id").alias("other_id"),
    )
    return (
        left_accounts.join(
            right_accounts.hint("merge"), ["zip_code", "other_name", "salt"]
        )
        .filter(col("id") != col("other_id"))
        .groupBy(
            least("id", "other_id").alias("id_a"),
            greatest("id", "other_id").alias("id_b"),
        )
        .agg(F.min((col("name") != col("other_name")).cast("int")).alias("distance"))
    )


def _match_key(*columns: str) -> Column:
    """Concatenate zip code and ``columns`` with newlines, which normalized text never contains. Null if any part is."""
    return concat("zip_code", *[part for name in columns for part in (lit("\n"), name)])


def assign_households(customers: DataFrame) -> DataFrame:
    """Return each customer's household id (the minimum member id) and household size.

    A household is a connected component of accounts linked by name or address within a zip code.
    """
    match_keys = explode(
        array(_match_key("address"), _match_key("first_name", "last_name"))
    ).alias("link")
    account_keys = (
        _normalize_customers(customers)
        .select("id", match_keys)
        .filter(col("link").isNotNull())
    )
    # Linking each account to the minimum id for its match key connects the group with only one edge per account.
    id_bounds = account_keys.groupBy("link").agg(
        F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    shared_keys = id_bounds.filter(col("least") < col("greatest"))
    members = connected_components(
        lookup(account_keys, shared_keys, "link", how="inner").select("id", "least")
    )
    sizes = members.groupBy(col("root").alias("household_id")).agg(
        (count("*") + 1).alias("size")
    )
    assignments = (
        distinct_ids(customers, "node")
        .join(members, "node", "left")
        .select(
            col("node").alias("customer_id"),
            coalesce("root", "node").alias("household_id"),
        )
    )
    return lookup(assignments, sizes, "household_id").select(
        "customer_id", "household_id", coalesce("size", lit(1)).alias("household_size")
    )


def customer_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return account pairs in the same zip code whose names are at most one edit apart."""
    return find_near_duplicates(Shop.at(spark, source)["customers"])


def customer_households(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts into households by transitively matching names or addresses within a zip code."""
    return assign_households(Shop.at(spark, source)["customers"])
