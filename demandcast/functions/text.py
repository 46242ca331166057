"""Normalization and CSV quoting for menu names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(
        lambda name: unicodedata.normalize("NFC", name.strip(" ").lower()),
        na_action="ignore",
    )


def folded_name(name_col: str) -> Column:
    """Trim spaces from a name, lowercase it and normalize it to Unicode NFC.

    Spark has no Unicode normalization, so this runs as a pandas UDF: apply it to distinct names.
    """
    return F.pandas_udf(_normalize_names, "string")(name_col)


def quote_csv_field(text_col: str) -> Column:
    """Format text as a CSV field, quoting it where needed to round-trip unchanged."""
    quoted = F.expr(f"""concat('"', replace({text_col}, '"', '""'), '"')""")
    return F.when(F.col(text_col).rlike(r'[",\r\n]|\A\s|\s\z|\A\z'), quoted).otherwise(
        F.col(text_col)
    )
