"""Convert landing files to the formats required by downstream systems.

Each job writes to the ``target`` folder, records conversion failures in a ``<name>_issues`` table
there, and returns its output as read back from the files.
"""

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrays_zip,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    lit,
    sort_array,
    transform,
    when,
    zip_with,
)

from tillhouse import schemas
from tillhouse.functions import file_names
from tillhouse.operators.joins import union_labelled
from tillhouse.plans.ingest.loads import write_issues
from tillhouse.session import cached, ensure_parallelism
from tillhouse.sinks.exports import Export, write_json_objects
from tillhouse.sinks.files import write_named_files
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources import records
from tillhouse.sources.conform import Conformed
from tillhouse.sources.csv_files import read_csv, to_csv_line
from tillhouse.sources.delivery import Layout
from tillhouse.sources.json_files import read_json
from tillhouse.sources.landing import (
    find_missing_files,
    named,
    open_landing,
    read_folder,
)
from tillhouse.sources.shop import TABLES, Shop
from tillhouse.steps import run_each

ORDER_EXPORT_SCHEMA = schemas.ORDER | {"created_at": "string"}
PRICE_LIST_SCHEMA = schemas.PRODUCT | {"price": "double"}
EXPORT_EXTENSIONS = ("csv", "json", "avro", "parquet", "xlsx")

# Maps Avro primitive types to Spark types.
AVRO_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
}


def nullable_avro_schema(record_name: str, columns: schemas.Columns) -> str:
    """Build an Avro schema in which every field is a union of null and the column's type."""
    spark_to_avro = {
        spark_type: avro_type for avro_type, spark_type in AVRO_TYPES.items()
    }
    fields = [
        {"name": name, "type": ["null", spark_to_avro[data_type]]}
        for name, data_type in columns.items()
    ]
    return json.dumps({"type": "record", "name": record_name, "fields": fields})


def avro_schema_to_columns(avro_schema: str) -> schemas.Columns:
    """Convert an Avro record schema to Spark columns. Fields must be primitive and may be nullable."""
    columns = {}
    for field in json.loads(avro_schema)["fields"]:
        branches = field["type"] if isinstance(field["type"], list) else [field["type"]]
        types = [branch for branch in branches if branch != "null"]
        if len(types) != 1 or str(types[0]) not in AVRO_TYPES:
            raise ValueError(
                f"Field {field['name']} must have one primitive type, not {field['type']}"
            )
        columns[field["name"]] = AVRO_TYPES[types[0]]
    return columns


PAYMENT_AVRO_SCHEMA = nullable_avro_schema("Payment", schemas.PAYMENT)


@dataclass(frozen=True)
class Conversion:
    """Configuration for a CSV conversion: input file pattern, schema, and whether to overwrite a completed export."""

    pattern: str
    columns: schemas.Columns
    overwrite: bool
    avro_schema: str | None = None

    def run(self, files: DataFrame, export: Export, warehouse: Warehouse) -> Export:
        """Convert the matching files to ``export`` and record issues in ``warehouse``.

        JSON output keeps all values as strings, keyed by each file's header. Avro output has only its schema's fields.
        """
        if export.is_finished() and not self.overwrite:
            return export
        files = named(files, self.pattern)
        layout = Layout(self.columns)
        if export.format == "json":
            with cached(read_csv(files, null_values=())) as raw_records:
                write_issues(
                    export.name, Conformed(raw_records, layout).issues(), warehouse
                )
                objects = raw_records.filter(records.is_valid_record()).select(
                    records.as_json_object()
                )
                return export.write(objects, writer=write_json_objects)
        with Conformed(read_csv(files), layout).read_once() as delivery:
            write_issues(export.name, delivery.issues(), warehouse)
            if self.avro_schema:
                return export.write(
                    delivery.declared_rows(), avro_schema=self.avro_schema
                )
            return export.write(delivery.rows())


CUSTOMERS = Conversion(
    "customer_*.csv", dict.fromkeys(schemas.CUSTOMER, "string"), overwrite=True
)
PRICE_LISTS = Conversion("price_list_*.csv", PRICE_LIST_SCHEMA, overwrite=True)
ORDER_EXPORTS = Conversion("order_export_*.csv", ORDER_EXPORT_SCHEMA, overwrite=False)
PAYMENTS = Conversion(
    "payments_*.csv", schemas.PAYMENT, overwrite=False, avro_schema=PAYMENT_AVRO_SCHEMA
)


def _convert(
    conversion: Conversion,
    spark: SparkSession,
    source: str,
    target: str | None,
    name: str,
) -> Export:
    warehouse = Warehouse(spark, target)
    return conversion.run(
        open_landing(spark, source),
        Export(spark, f"{warehouse.location}/{name}"),
        warehouse,
    )


def convert_csv_parquet(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pattern: str = ORDER_EXPORTS.pattern,
    name: str = "order_export",
    columns: schemas.Columns = ORDER_EXPORT_SCHEMA,
) -> DataFrame:
    """Convert CSV files to Parquet unless the output exists. Types not declared in ``columns`` are inferred."""
    conversion = replace(ORDER_EXPORTS, pattern=pattern, columns=columns)
    return _convert(conversion, spark, source, target, f"{name}.parquet").read(columns)


def convert_csv_avro(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pattern: str = PAYMENTS.pattern,
    name: str = "payments",
    avro_schema: str = PAYMENT_AVRO_SCHEMA,
) -> DataFrame:
    """Convert CSV files to Avro with exactly the fields of ``avro_schema``, unless the output exists."""
    columns = avro_schema_to_columns(avro_schema)
    conversion = replace(
        PAYMENTS, pattern=pattern, columns=columns, avro_schema=avro_schema
    )
    return _convert(conversion, spark, source, target, f"{name}.avro").read(columns)


def convert_csv_excel(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pattern: str = PRICE_LISTS.pattern,
    name: str = "price_list",
    columns: schemas.Columns = PRICE_LIST_SCHEMA,
) -> DataFrame:
    """Convert CSV files to Excel workbooks within the sheet row limit, overwriting existing output."""
    conversion = replace(PRICE_LISTS, pattern=pattern, columns=columns)
    return _convert(conversion, spark, source, target, f"{name}.xlsx").read(columns)


def convert_csv_json(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pattern: str = CUSTOMERS.pattern,
    name: str = "customers",
    columns: tuple[str, ...] = tuple(schemas.CUSTOMER),
) -> DataFrame:
    """Convert CSV files to JSON arrays of records with all values as strings, overwriting existing output.

    Each object's keys come from its source file's header; ``columns`` only selects which are returned.
    """
    conversion = replace(
        CUSTOMERS, pattern=pattern, columns=dict.fromkeys(columns, "string")
    )
    export = _convert(conversion, spark, source, target, f"{name}.json")
    return spark.read.schema(schemas.ddl(conversion.columns)).json(
        export.folder(), multiLine=True
    )


def json_files_to_csv(files: DataFrame, warehouse: Warehouse, name: str) -> str:
    """Write ``<stem>.csv`` for each JSON file not yet converted, and return the output folder.

    A single Spark job converts all files, each with its own header.
    """

    def format_cell(text: Column, value_type: Column) -> Column:
        return when(value_type == "boolean", initcap(text)).otherwise(text)

    folder = f"{warehouse.location}/{name}"
    csv_name = file_names.storable(
        concat(file_names.stem(col("file_name")), lit(".csv"))
    )
    row = when(records.is_header(), col("columns")).otherwise(
        zip_with("cells", "kinds", format_cell)
    )
    with cached(
        read_json(find_missing_files(folder, files, csv_name), flat_only=True)
    ) as raw_records:
        write_issues(
            name, Conformed(raw_records.filter(records.is_header())).issues(), warehouse
        )
        csv_lines = raw_records.filter(col("problem").isNull()).select(
            csv_name.alias("file_name"),
            col("record_no").alias("piece_no"),
            to_csv_line(row).cast("binary").alias("content"),
        )
        write_named_files(csv_lines, folder)
    return folder


def convert_json_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Convert each JSON file to a CSV file with the same stem, skipping files already converted.

    Schemas vary by file, so each record is returned as ``name=value`` pairs, sorted by name.
    """
    folder = json_files_to_csv(
        named(open_landing(spark, source), "*.json"), Warehouse(spark, target), "csv"
    )
    sorted_fields = sort_array(arrays_zip("columns", "cells"))
    pairs = transform(
        sorted_fields, lambda pair: concat_ws("=", pair["columns"], pair["cells"])
    )
    files = read_folder(spark, folder)
    stem = file_names.stem(file_names.percent_decode(col("file_name")))
    parsed_records = (
        read_csv(files, null_values=())
        .filter(~records.is_header())
        .select(stem, array_join(pairs, "|"))
    )
    # A file with no columns has a blank header line followed by one blank line per record.
    blank_lines = explode(array_repeat(lit(""), col("size_bytes").cast("int") - 1))
    empty_records = files.filter(col("content").substr(1, 1) == b"\n").select(
        stem, blank_lines
    )
    return parsed_records.union(empty_records).toDF("stem", "record")


def export_formats(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str = "customers",
    extensions: tuple[str, ...] = EXPORT_EXTENSIONS,
) -> DataFrame:
    """Export a full table in each requested format, overwriting existing output, and read each export back."""
    columns = {
        name: data_type
        for name, data_type in TABLES[table].items()
        if name not in schemas.LOAD_METADATA
    }
    df = ensure_parallelism(Shop.at(spark, source)[table].select(*columns))
    folder = Warehouse(spark, target).location
    exports = [
        Export(spark, f"{folder}/{table}.{extension}") for extension in extensions
    ]
    exported_dfs = run_each(
        spark, lambda export: export.write(df).read(columns), exports
    )
    return union_labelled(dict(zip(extensions, exported_dfs)), "format")
