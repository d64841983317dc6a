"""Configurable study settings: the winter season and the window around a break-up peak."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date, timedelta


def _parse_month_day(text: str) -> int:
    try:
        parsed = date.fromisoformat(f"2000-{text}")
    except ValueError:
        raise ValueError(
            f"a season bound must be a day written MM-dd, not {text!r}"
        ) from None
    return parsed.month * 100 + parsed.day


@dataclass(frozen=True)
class Season:
    """An inclusive range of calendar days. It crosses the year boundary if ``end`` is before ``start``.

    A sub-daily grid stops at 00:00 on the last day, unless ``whole_last_day`` is set.
    """

    start: str = "11-01"
    end: str = "03-31"
    whole_last_day: bool = False

    def __post_init__(self) -> None:
        _parse_month_day(self.start)
        _parse_month_day(self.end)

    @property
    def first_month_day(self) -> int:
        return _parse_month_day(self.start)

    @property
    def last_month_day(self) -> int:
        return _parse_month_day(self.end)

    @property
    def wraps(self) -> bool:
        return self.last_month_day < self.first_month_day


@dataclass(frozen=True)
class EventWindow:
    """The number of days of readings to include before and after a break-up peak."""

    days_before: int = 5
    days_after: int = 5

    def __post_init__(self) -> None:
        if min(self.days_before, self.days_after) < 0:
            raise ValueError("the days before and after a peak cannot be negative")

    @property
    def before(self) -> timedelta:
        return timedelta(days=self.days_before)

    @property
    def after(self) -> timedelta:
        return timedelta(days=self.days_after)


WINTER = Season()
DEFAULT_EVENT_WINDOW = EventWindow()


@dataclass(frozen=True)
class Settings:
    season: Season = WINTER
    event_window: EventWindow = DEFAULT_EVENT_WINDOW

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Read a TOML file with the optional tables ``[season]`` and ``[event_window]``."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        unknown_keys = set(config) - {"season", "event_window"}
        if unknown_keys:
            raise ValueError(f"unknown settings in {path}: {sorted(unknown_keys)}")
        return cls(
            Season(**config.get("season", {})),
            EventWindow(**config.get("event_window", {})),
        )
