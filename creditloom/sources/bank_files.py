"""Reader for the bank's semicolon-delimited extracts, one per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from creditloom.sources.delimited import read_csv
from creditloom.sources.tables import SCHEMAS

SEPARATOR = ";"

DISTRICT_SCHEMA = """
    code bigint, district_name string, region_name string, inhabitants int, towns_under_500 int,
    towns_500_1999 int, towns_2000_9999 int, towns_over_10000 int, cities int, urban_ratio double,
    average_salary int, unemployment_95 string, unemployment_96 double, entrepreneurs_per_1000 int,
    crimes_95 string, crimes_96 int"""

FILE_SCHEMAS = {
    **{
        name: SCHEMAS[name]
        for name in (
            "trans_dev",
            "trans_comp",
            "loan_dev",
            "loan_comp",
            "disp",
            "card_dev",
        )
    },
    "district": DISTRICT_SCHEMA,
}

# Target types of the numeric columns that arrive as strings, with "?" for missing values.
NUMERIC_STRING_COLUMNS = {"unemployment_95": "double", "crimes_95": "int"}


def bank_file_path(folder: str, name: str) -> str:
    """Return the path of an extract, which may be a single file or a directory of part files."""
    return f"{folder}/{name}.csv"


def read_bank_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract into a typed DataFrame. Header names are ignored; NaN and "?" become null."""
    schema = StructType.fromDDL(FILE_SCHEMAS[name])
    # Read doubles as strings too: a cast accepts every spelling of NaN, while the CSV reader accepts only one.
    double_columns = [field.name for field in schema if field.dataType == DoubleType()]
    raw_fields = [
        StructField(field.name, StringType()) if field.name in double_columns else field
        for field in schema
    ]
    raw_df = read_csv(
        spark, bank_file_path(folder, name), StructType(raw_fields), separator=SEPARATOR
    )

    strict_casts = {column: col(column).cast("double") for column in double_columns}
    lenient_casts = {
        column: col(column).try_cast(dtype)
        for column, dtype in NUMERIC_STRING_COLUMNS.items()
    }
    typed_df = raw_df.withColumns(
        {
            column: cast
            for column, cast in (strict_casts | lenient_casts).items()
            if column in raw_df.columns
        }
    )
    return typed_df.withColumns(
        {
            column: expr(f"nanvl({column}, NULL)")
            for column, dtype in typed_df.dtypes
            if dtype == "double"
        }
    )
