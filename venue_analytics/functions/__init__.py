"""Column expressions shared by the operators: geohash, clocks, hours, lists, text."""

from venue_analytics.functions.clock import WEEKDAYS, second_of_day, utc_wall_clock, weekday_index, weekday_name
from venue_analytics.functions.geo import geohash, haversine_km, valid_point
from venue_analytics.functions.hours import open_at, parse_day, weekly_schedule

__all__ = [
    "WEEKDAYS",
    "geohash",
    "haversine_km",
    "open_at",
    "parse_day",
    "second_of_day",
    "utc_wall_clock",
    "valid_point",
    "weekday_index",
    "weekday_name",
    "weekly_schedule",
]
