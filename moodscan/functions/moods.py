"""Polarity rules: quantising lexicon means and labelling post moods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOODS = ("excited", "happy", "upset", "angry")


def quantise(mean: Column) -> Column:
    """Five levels: 1 for m >= 0.5, 0.5 for 0 < m < 0.5, -0.5 for -0.5 < m < 0, -1 for m <= -0.5, else 0.

    NaN is tested first because Spark orders NaN above every number.
    """
    return (
        F.when(mean.isNull() | F.isnan(mean), F.lit(0.0))
        .when(mean >= 0.5, F.lit(1.0))
        .when(mean > 0, F.lit(0.5))
        .when(mean <= -0.5, F.lit(-1.0))
        .when(mean < 0, F.lit(-0.5))
        .otherwise(F.lit(0.0))
    )


def mood(polarity: Column) -> Column:
    """excited p >= 1; happy 0 <= p < 1; upset -1 <= p < 0; angry p < -1; NULL polarity gives NULL."""
    return (
        F.when(polarity.isNull() | F.isnan(polarity), F.lit(None).cast("string"))
        .when(polarity >= 1, F.lit("excited"))
        .when(polarity >= 0, F.lit("happy"))
        .when(polarity >= -1, F.lit("upset"))
        .otherwise(F.lit("angry"))
    )


def mood_mass(polarity: Column, name: str) -> Column:
    """Aggregate: sum of |polarity| over rows of mood ``name``, 0 when there are none."""
    return F.coalesce(F.sum(F.when(mood(polarity) == name, F.abs(polarity))), F.lit(0.0))


def mood_count(polarity: Column, name: str) -> Column:
    """Aggregate: number of rows of mood ``name``."""
    return F.count(F.when(mood(polarity) == name, F.lit(1)))


def shares(masses: dict[str, Column]) -> dict[str, Column]:
    """Each mood mass over the four-mood total; NULL when the total is 0."""
    total = masses["excited"] + masses["happy"] + masses["upset"] + masses["angry"]
    return {name: F.try_divide(masses[name], F.nullif(total, F.lit(0.0))) for name in MOODS}


def positive_percent_of(masses: dict[str, Column]) -> Column:
    """100 * (excited + happy) / total mass; NULL when the total is 0."""
    total = masses["excited"] + masses["happy"] + masses["upset"] + masses["angry"]
    return F.try_divide((masses["excited"] + masses["happy"]) * 100.0, F.nullif(total, F.lit(0.0)))
