"""Settings that differ between warehouse and workbook scoring. All other scoring logic is shared."""

from dataclasses import dataclass, replace

from skillgrade.schemas import ASSESSMENT_KEY_COLUMNS, ASSESSMENT_NAME_COLUMNS


@dataclass(frozen=True)
class Profile:
    """Configuration for the scoring rules.

    Attributes:
        scope: Grouping columns within which a person's ratings are aggregated across all raters.
        assessment: Columns that uniquely identify a result row within the scope.
        catalog_requirements: If True, score people against their role's requirements, so an unrated
            core capability counts against them. Otherwise score them against rated capabilities only.
        quorum: Minimum number of rows that must meet an overall level below 4. None means all rated rows.
        fallback: Default overall level for a person who meets no level threshold.
        scores_missing_id: If True, score ratings with a null person id as one person. Otherwise they get 0.
    """

    scope: tuple[str, ...]
    assessment: tuple[str, ...]
    catalog_requirements: bool
    quorum: int | None
    fallback: int | None
    scores_missing_id: bool

    @property
    def person_key(self) -> list[str]:
        return [*self.scope, "matricula"]

    @property
    def assessment_key(self) -> list[str]:
        return [*self.scope, *self.assessment]

    def within(self, *scope: str) -> "Profile":
        """Return a copy of this profile with the given scope columns."""
        return replace(self, scope=scope)


WAREHOUSE_PROFILE = Profile(
    scope=("id_carga", "fk_fecha"),
    assessment=ASSESSMENT_KEY_COLUMNS,
    catalog_requirements=True,
    quorum=None,
    fallback=None,
    scores_missing_id=True,
)

WORKBOOK_PROFILE = Profile(
    scope=("source_file",),
    assessment=ASSESSMENT_NAME_COLUMNS,
    catalog_requirements=False,
    quorum=4,
    fallback=0,
    scores_missing_id=False,
)
