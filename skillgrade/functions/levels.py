"""The 0 to 5 scale used for ratings and results."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for levels 0 to 5. Level 0 is labelled differently in ratings and in computed results.
RATING_LABELS = (
    "No evidenciado",
    "Novato",
    "Principiante avanzado",
    "Competente",
    "Proficiente",
    "Master",
)
RESULT_LABELS = ("Pre novato", *RATING_LABELS[1:])

LEVELS = range(len(RATING_LABELS))
COMPETENT = 3

# Dimension key and name of the behaviour under which the domain level is reported.
DOMAIN_KEY = 4
DOMAIN_NAME = "Domain expertise"


def _lookup_label(level: Column | str, labels: Sequence[str]) -> Column:
    return F.get(F.lit(list(labels)), level)


def rating_label(level: Column | str) -> Column:
    """Return the label for a rater-assigned level, or null if it is out of range."""
    return _lookup_label(level, RATING_LABELS)


def result_label(level: Column | str) -> Column:
    """Return the label for a computed level."""
    return _lookup_label(level, RESULT_LABELS)


def is_valid_level(level: str = "n_nivel") -> Column:
    """Return whether a level is between 0 and 5 inclusive, or null if the level is null."""
    return F.col(level).between(LEVELS[0], LEVELS[-1])


def clamp_to_scale(estimate: Column) -> Column:
    """Clamp an estimated level to the range 0 to 5."""
    return F.greatest(
        F.lit(float(LEVELS[0])), F.least(F.lit(float(LEVELS[-1])), estimate)
    )
