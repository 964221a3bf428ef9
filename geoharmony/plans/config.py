"""Run configuration of the school map build."""

from __future__ import annotations

from dataclasses import dataclass, field

from geoharmony.operators.geo import DEFAULT_CELL_DEGREES

# School-type literals that select state secondary schools in each register.
ENGLAND_EXCLUDED_GROUP = "Independent schools"
ENGLAND_PHASE = "Secondary"
SCOTLAND_TYPE = "Secondary"
WALES_TYPE = "Secondary (ages 11-19)"

# Attribution published with the bundle.
DEFAULT_ATTRIBUTION = (
    "School, attainment and deprivation statistics from the education and statistics "
    "departments of England, Scotland and Wales; postcode positions and constituency "
    "boundaries from the national statistics office. Open Government Licence."
)


@dataclass(frozen=True)
class RunConfig:
    """Settings of one build.

    ``show_feedback`` merges the employer-engagement deciles of
    ``feedback_year`` into the published tables. ``postcode_patches`` holds
    ``(postcode, latitude, longitude)`` corrections for known-bad positions.
    ``cell_degrees`` is the index cell of the point-in-polygon join.
    """

    version: str = "v1"
    show_feedback: bool = False
    feedback_year: int = 2023
    postcode_patches: tuple[tuple[str, float, float], ...] = field(default_factory=tuple)
    cell_degrees: float = DEFAULT_CELL_DEGREES
    escape_html: bool = True
    attribution: str = DEFAULT_ATTRIBUTION
