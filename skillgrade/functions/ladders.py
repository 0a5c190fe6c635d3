"""Declarative scoring rules.

Domain and overall levels are computed the same way: count a person's ratings at or above given levels,
then take the highest level whose counters all meet their thresholds. Levels are evaluated independently,
so a higher level can be met even if a lower one is not.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level -> counter -> minimum required value.
LevelThresholds = dict[int, dict[str, Column]]

# Counter -> (minimum rating level, weight column).
CAPABILITY_COUNTERS = {
    "my2_core": (2, "as_core"),
    "my3_core": (3, "as_core"),
    "my4_core": (4, "as_core"),
    "my5_core": (5, "as_core"),
    "my2_complementaria": (2, "as_complementary"),
    "my4_complementaria": (4, "as_complementary"),
    "my5_complementaria": (5, "as_complementary"),
}

# Number of core and complementary capabilities a person is assessed against.
REQUIREMENTS = {"n_cores": "as_core", "n_complementarias": "as_complementary"}

# Counter -> predicate selecting the behaviour and domain rows to count.
BEHAVIOUR_COUNTERS = {
    "my0": "behaviour_level >= 0",
    "my1": "behaviour_level >= 1",
    "my2": "behaviour_level >= 2",
    "my3": "behaviour_level >= 3",
    "my4_domain_expertise": "behaviour_level >= 4 AND is_domain",
    "my4_otros": "behaviour_level >= 4 AND NOT is_domain",
    "my5_domain_expertise": "behaviour_level >= 5 AND is_domain",
    "n_total": "behaviour_level IS NOT NULL",
}


def capability_counts() -> dict[str, Column]:
    """Build aggregates for the capability counters from ``capability_level`` and the two weight columns."""
    return {
        name: F.expr(f"sum(if(capability_level >= {min_level}, {weight_col}, 0))")
        for name, (min_level, weight_col) in CAPABILITY_COUNTERS.items()
    }


def behaviour_counts() -> dict[str, Column]:
    """Build aggregates for the behaviour counters from ``behaviour_level`` and ``is_domain``."""
    return {
        name: F.expr(f"count_if({condition})")
        for name, condition in BEHAVIOUR_COUNTERS.items()
    }


def build_domain_thresholds(
    min_fraction: Column | float = 0.5, min_count: Column | int = 2
) -> LevelThresholds:
    """Return the thresholds for each domain level.

    ``min_fraction`` is the fraction of required capabilities needed for levels 1 to 3, applied without rounding.
    ``min_count`` is the number of high ratings needed for levels 4 and 5.
    """
    n_core = F.col("n_cores")
    n_complementary = F.col("n_complementarias")
    min_count_col = F.lit(min_count)
    return {
        5: {
            "my4_core": n_core,
            "my5_core": min_count_col,
            "my5_complementaria": min_count_col,
        },
        4: {"my4_core": n_core, "my4_complementaria": min_count_col},
        3: {"my3_core": n_core, "my2_complementaria": n_complementary * min_fraction},
        2: {"my3_core": n_core * min_fraction, "my2_core": n_core},
        1: {"my2_core": n_core * min_fraction},
    }


def build_overall_thresholds(min_count: Column) -> LevelThresholds:
    """Return the thresholds for each overall level. Levels below 4 need ``min_count`` rows at or above the level."""
    one = F.lit(1)
    return {
        5: {"my5_domain_expertise": one},
        4: {"my4_domain_expertise": one, "my4_otros": one},
        **{level: {f"my{level}": min_count} for level in (3, 2, 1, 0)},
    }


def highest_level_met(
    thresholds: LevelThresholds,
    default: int | None = 0,
    counters: Mapping[str, Column] | None = None,
) -> Column:
    """Return the highest level whose thresholds are all met, or ``default``. A null threshold is never met.

    Counters are read from the columns of the same name unless ``counters`` overrides them.
    """
    candidates = []
    for level, minimums in sorted(thresholds.items(), reverse=True):
        all_met = F.lit(True)
        for counter, minimum in minimums.items():
            all_met &= (counters[counter] if counters else F.col(counter)) >= minimum
        candidates.append(F.when(all_met, level))
    return F.coalesce(*candidates, F.lit(default))
