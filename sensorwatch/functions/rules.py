"""Threshold and risk-status rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorwatch.specs import (
    CRITICAL,
    HIGH_HUMIDITY,
    HIGH_TEMPERATURE,
    HUMIDITY,
    SAFE,
    STATUS_LABELS,
    TEMPERATURE,
)


def above(reading: Column, threshold: int | Column) -> Column:
    """Strictly above the threshold; a null reading is never above."""
    return F.coalesce(reading > threshold, F.lit(False))


def status_code(
    temperature: Column,
    humidity: Column,
    temperature_threshold: int = TEMPERATURE.threshold,
    humidity_threshold: int = HUMIDITY.threshold,
) -> Column:
    """One of the four statuses; the first matching rule wins."""
    hot = above(temperature, temperature_threshold)
    humid = above(humidity, humidity_threshold)
    return (
        F.when(hot & humid, F.lit(CRITICAL))
        .when(hot, F.lit(HIGH_TEMPERATURE))
        .when(humid, F.lit(HIGH_HUMIDITY))
        .otherwise(F.lit(SAFE))
    )


def status_label(code: Column) -> Column:
    """The monitor's display text for a status code."""
    expr = None
    for status, label in STATUS_LABELS.items():
        expr = F.when(code == status, F.lit(label)) if expr is None else expr.when(code == status, F.lit(label))
    return expr
