"""Line-level parsing and validation of the offices' ledger files. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from creditloom.sources.tables import LEDGER_FIELDS

# Regex that a non-empty value of each type must match. Fields are never quoted or trimmed.
VALUE_PATTERNS = {
    "bigint": "[0-9]{1,18}",
    "int": "[0-9]{1,6}",
    "decimal(14,2)": "-?[0-9]{1,12}(?:[.][0-9]{1,2})?",
    "string": "[^;]+",
}
FIELD_PATTERNS = {
    name: (
        VALUE_PATTERNS[dtype] if name == "trans_id" else f"(?:{VALUE_PATTERNS[dtype]})?"
    )
    for name, dtype in LEDGER_FIELDS.items()
}


def _matches(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


_IS_WELL_FORMED = _matches("line_text", ";".join(FIELD_PATTERNS.values()) + r"\r?")


def _records(lines: DataFrame) -> DataFrame:
    """Drop blank and header lines, and split the rest into ``fields``, ignoring any trailing carriage return."""
    strip_cr_expr = r"IF(endswith(line_text, '\r'), substr(line_text, 1, length(line_text) - 1), line_text)"
    data_lines = lines.filter(
        r"line_text NOT IN ('', '\r') AND NOT startswith(line_text, 'trans_id;')"
    )
    return data_lines.selectExpr("*", f"split({strip_cr_expr}, ';') AS fields")


def parse_valid_transactions(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into the ten typed ledger fields, keeping its ``line_id``."""
    field_exprs = (
        f"try_cast(nullif(get(fields, {index}), '') AS {dtype}) AS {name}"
        for index, (name, dtype) in enumerate(LEDGER_FIELDS.items())
    )
    return _records(lines).filter(_IS_WELL_FORMED).selectExpr(*field_exprs, "line_id")


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return each malformed line with its source file, line number and first validation failure as ``reason``."""
    field_checks = " ".join(
        f"WHEN NOT {_matches(f'get(fields, {index})', pattern)} THEN 'malformed {name}'"
        for index, (name, pattern) in enumerate(FIELD_PATTERNS.items())
    )
    reason_expr = f"""CASE
        WHEN size(fields) != {len(LEDGER_FIELDS)} THEN concat(size(fields), ' fields instead of {len(LEDGER_FIELDS)}')
        WHEN get(fields, 0) = '' THEN 'missing trans_id' {field_checks} END AS reason"""
    invalid_lines = _records(lines).filter(f"NOT {_IS_WELL_FORMED}")
    return invalid_lines.selectExpr(
        "line_id", "file_name", "line_no", "line_text", reason_expr
    )
