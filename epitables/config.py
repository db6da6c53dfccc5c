"""Release settings and level spaces.

A release is computed for one participant (a registry) over fixed calendar
windows. The values are passed explicitly to every operator instead of living
in process-wide state, so two releases with different settings can be built in
one Spark session.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Settings:
    """Calendar windows, level spaces and region layout of one release."""

    participant_name: str = "registry"
    first_year_incidence: int = 1990
    last_year_incidence: int = 2022
    first_year_mortality: int = 1990
    last_year_mortality: int = 2022
    first_year_region: int = 2000
    first_year_prevalence: int = 2003
    first_year_regional_prevalence: int = 2010
    last_year_survival: int = 2022
    top_region: int = 10
    sub_regions: tuple[int, ...] = (11, 12, 13, 14, 15)
    has_sub_regions: bool = True
    sexes: tuple[int, ...] = (1, 2)
    agegroups: tuple[int, ...] = tuple(range(1, 19))
    # First years of the five-year periods; the last one is open-ended.
    period_starts: tuple[int, ...] = (1993, 1998, 2003, 2008, 2013, 2018)
    # Prevalence follow-up windows in full years, with their table labels.
    prevalence_windows: tuple[tuple[int, str], ...] = (
        (1, "0 - 0"),
        (3, "0 - 2"),
        (5, "0 - 4"),
        (10, "0 - 9"),
        (1000, "0 - 999"),
    )
    entity_level_columns: tuple[str, ...] = (
        "entity_level_10",
        "entity_level_20",
        "entity_level_30",
    )
    # Codes marking a record whose entity was not reported.
    not_reported_entity: int = 999
    # Basis-of-diagnosis codes: microscopically verified, and death certificate only.
    bod_verified: tuple[int, ...] = (5, 6, 7)
    bod_dco: tuple[int, ...] = (0,)
    versions: dict = field(default_factory=lambda: {"epitables": "0.1.0"})
    # True when the records passed in are already one row per record_id (for example
    # a table written by `write_distinct_records`); statistics then skip their own
    # de-duplication shuffle.
    records_distinct: bool = False

    @property
    def regions(self) -> tuple[int, ...]:
        if self.has_sub_regions:
            return (self.top_region,) + tuple(self.sub_regions)
        return (self.top_region,)

    @property
    def incidence_years(self) -> tuple[int, int]:
        return (self.first_year_incidence, self.last_year_incidence)

    @property
    def prevalence_years(self) -> tuple[int, ...]:
        return tuple(range(self.first_year_prevalence, self.last_year_incidence + 1))

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    def as_metadata(self) -> list[tuple[str, str]]:
        """Settings as (name, value) text pairs for the archive metadata table."""
        names = [
            "participant_name",
            "first_year_incidence",
            "first_year_mortality",
            "first_year_region",
            "last_year_incidence",
            "last_year_mortality",
            "last_year_survival",
        ]
        return [(n, str(getattr(self, n))) for n in names]
