"""Convert CSV feeds to other file formats and load tables using only the converted files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import union_labelled
from tillhouse.plans.ingest import conversions
from tillhouse.plans.ingest.loads import stage_delivery
from tillhouse.plans.quality.figures import column_figures
from tillhouse.sinks.exports import Export
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.datasets import open_dataset
from tillhouse.sources.delivery import Layout
from tillhouse.sources.landing import open_landing
from tillhouse.steps import run_each

# Maps each table to its conversion and default output name.
TABLE_CONVERSIONS = {
    "customers_dw": (conversions.CUSTOMERS, "customers.json"),
    "products_dw": (conversions.PRICE_LISTS, "price_list.xlsx"),
    "orders_dw": (conversions.ORDER_EXPORTS, "order_export.parquet"),
    "order_payments_dw": (conversions.PAYMENTS, "payments.avro"),
}


def load_path(table_name: str, path: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite a table with all files at ``path``, inferring the schema. The extension determines the format."""
    dataset = open_dataset(warehouse.spark, path, Layout())
    staged = stage_delivery(
        table_name, dataset, warehouse, lambda delivery: delivery.rows("file_name")
    )
    staged.commit()
    return staged.rows.read()


def convert_and_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert four CSV feeds to JSON, Excel, Parquet and Avro, load a table from each, and profile its columns.

    ``paths`` maps table names to output paths, which default to locations under ``target``. A rerun overwrites
    the JSON and Excel output, and keeps completed Parquet and Avro output.
    """
    files = open_landing(spark, source)
    warehouse = Warehouse(spark, target)

    def process_table(table_name: str) -> DataFrame:
        conversion, output_name = TABLE_CONVERSIONS[table_name]
        export = Export(
            spark, (paths or {}).get(table_name, f"{warehouse.location}/{output_name}")
        )
        df = load_path(
            table_name, conversion.run(files, export, warehouse).folder(), warehouse
        )
        missing_columns = {
            column: lit(None).cast("string")
            for column in conversion.columns
            if column not in df.columns
        }
        return column_figures(
            df.withColumns(missing_columns).select(*conversion.columns)
        )

    column_stats = union_labelled(
        dict(zip(TABLE_CONVERSIONS, run_each(spark, process_table, TABLE_CONVERSIONS))),
        "table_name",
    )
    value_count = (col("row_count") - col("null_count")).alias("value_count")
    return column_stats.select(
        "table_name", "column_name", value_count, "distinct_count"
    )
