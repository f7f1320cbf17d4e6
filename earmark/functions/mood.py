"""Mood of a track from its valence and energy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five moods, alphabetically (ties in a dominant mood go to the smallest).
MOODS = ("angry", "happy", "neutral", "peaceful", "sad")

# Thresholds of the mood rule: high is >= 0.6, low is < 0.4.
HIGH = 0.6
LOW = 0.4


def classify_mood(valence: Column | str, energy: Column | str) -> Column:
    """First matching rule wins; any NULL input or middle value is 'neutral'.

    valence >= 0.6 and energy >= 0.6 -> happy; valence >= 0.6 and energy < 0.6
    -> peaceful; valence < 0.4 and energy >= 0.6 -> angry; valence < 0.4 and
    energy < 0.4 -> sad. Comparisons are exact on doubles.
    """
    v = F.col(valence) if isinstance(valence, str) else valence
    e = F.col(energy) if isinstance(energy, str) else energy
    return (
        F.when((v >= HIGH) & (e >= HIGH), F.lit("happy"))
        .when((v >= HIGH) & (e < HIGH), F.lit("peaceful"))
        .when((v < LOW) & (e >= HIGH), F.lit("angry"))
        .when((v < LOW) & (e < LOW), F.lit("sad"))
        .otherwise(F.lit("neutral"))
    )
