"""Word tokenization for free text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text with only code points below the combining marks (U+0300) is already in NFC.
_MAY_BE_DECOMPOSED = r"[^\x00-\x{02ff}]"


def normalize_nfc(text: str) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in for this, so the few rows that need it use a pandas UDF."""

    @F.pandas_udf("string")
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return F.coalesce(
        to_nfc(F.when(F.col(text).rlike(_MAY_BE_DECOMPOSED), F.col(text))), text
    )


def words(text: str, min_letters: int = 1) -> Column:
    """Tokenize the full text into lowercase runs of at least ``min_letters`` letters, preserving order."""
    return F.regexp_extract_all(
        F.lower(normalize_nfc(text)), F.lit(rf"\p{{L}}{{{min_letters},}}"), 0
    )
