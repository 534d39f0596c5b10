"""Festival-specific configuration."""

from __future__ import annotations

from dataclasses import dataclass

SITE_URL = "https://guide.example"
TIME_ZONE = "Europe/Brussels"
FIRST_EDITION = 2005
PLACEHOLDER_ARTIST = "TBA"


@dataclass(frozen=True)
class NamingConfig:
    """Rules for cleaning event and artist names.

    ``series_tag`` is stripped from both ends of a title. A listing whose full title matches one of
    ``excluded_names`` (case-insensitive) announces the festival itself and is not an event. With
    ``strict_lineups``, lineups are split only on whole words, unlike in the published history.
    """

    series_tag: str = "FEST"
    excluded_names: tuple[str, ...] = ("placeholder night", "placeholder nights")
    strict_lineups: bool = False


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float


DEFAULT_NAMING = NamingConfig()

# Bounds of the city's metropolitan area and of all valid coordinates.
CITY_BOUNDS = BoundingBox(south=52.28, north=52.50, west=4.63, east=5.08)
WORLD_BOUNDS = BoundingBox(south=-90.0, north=90.0, west=-180.0, east=180.0)
