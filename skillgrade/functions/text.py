"""Column expressions for name normalization and text parsing."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A *(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) *\z"


def fold(name: Column | str) -> Column:
    """The form in which the warehouse compares names: lower case without trailing spaces.

    Accents, leading spaces and other white space still tell names apart.
    """
    return F.lower(F.rtrim(name))


def fold_accents(name: Column | str) -> Column:
    """Apply ``fold``, normalize to Unicode NFD and strip combining diacritical marks, so "Diseño" becomes "diseno".

    Spark has no built-in for this, so non-ASCII names go through a pandas UDF. Each batch has few distinct names.
    """

    @F.pandas_udf("string")
    def strip_accents(names: pd.Series) -> pd.Series:
        combining_marks = dict.fromkeys(range(0x300, 0x370))
        distinct_names = names.dropna().unique()
        return names.map(
            {
                name: unicodedata.normalize("NFD", name).translate(combining_marks)
                for name in distinct_names
            }.get
        )

    folded = fold(name)
    return F.coalesce(
        strip_accents(F.when(F.octet_length(folded) > F.length(folded), folded)), folded
    )


# Collation -> function that normalizes names for comparison. Case (c) and accents (a) are each sensitive (s) or
# insensitive (i). Trailing spaces are always ignored. Joins on Spark's native collated types would not broadcast,
# and its accent-insensitive collations also ignore differences that these rules preserve.
COLLATIONS = {"cs_as": F.rtrim, "ci_as": fold, "ci_ai": fold_accents}
DEFAULT_COLLATION = "ci_as"


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def sheet_join_key() -> Column:
    """Build the join key between a sheet row and the catalog sheet. The key is null if any part is null."""
    return F.concat("rol", "chapter", "capacidad")


def parse_decimal(text: Column | str) -> Column:
    """Parse digits with an optional minus sign and decimal point as a double. Return null for any other text."""
    return F.regexp_extract(text, _DECIMAL, 1).try_cast("double")


def file_name(path: Column | str) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)
