"""Column-level building blocks: mood, time dimensions, JSON fields, aggregates."""

from earmark.functions.mood import MOODS, classify_mood
from earmark.functions.timecols import epoch_minute, time_dimensions, session_gap
from earmark.functions.aggregates import dominant, minutes

__all__ = [
    "MOODS",
    "classify_mood",
    "epoch_minute",
    "time_dimensions",
    "session_gap",
    "dominant",
    "minutes",
]
