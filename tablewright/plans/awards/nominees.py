"""Split joint nominations into individual nominees."""

import re

from pyspark.sql import DataFrame

from tablewright.operators.custom import Record, flat_map

NOMINEE_SCHEMA = "year bigint, category string, nominee string, nominee_number int"
_NOMINEE_SEPARATOR = re.compile(",| and ")


def nominees_of(award: Record) -> list[Record]:
    """Return one record per name in the award's ``entity``, numbered from 1."""
    names = (
        name.strip(" ") for name in _NOMINEE_SEPARATOR.split(award["entity"] or "")
    )
    return [
        {
            "year": award["year"],
            "category": award["category"],
            "nominee": nominee,
            "nominee_number": number,
        }
        for number, nominee in enumerate(filter(None, names), start=1)
    ]


def explode_nominees(awards: DataFrame) -> DataFrame:
    """Explode each nomination into one row per nominee."""
    return flat_map(
        awards.select("year", "category", "entity"), nominees_of, NOMINEE_SCHEMA
    )
