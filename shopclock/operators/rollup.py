"""Roll up additive measures from postal areas to cities, states and the grand total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, grouping, lit, when

from shopclock.domain import AREA_KEYS


def roll_up_places(
    area_totals: DataFrame, measures: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Sum ``measures`` at each ``level`` (postal_code, city, state and all), always grouping by ``within``.

    Rolled-up location columns are null; ``level`` distinguishes them from nulls in the data.
    The input is pre-aggregated per area, so the fourfold expansion applies to few rows.
    """
    grouping_sets = [
        [*AREA_KEYS[:depth], *within] for depth in range(len(AREA_KEYS), -1, -1)
    ]
    level = coalesce(
        *(when(grouping(key) == 0, key) for key in reversed(AREA_KEYS)), lit("all")
    )
    return (
        area_totals.groupingSets(grouping_sets, *AREA_KEYS, *within)
        .agg(
            level.alias("level"),
            *(F.sum(measure).alias(measure) for measure in measures)
        )
        .select("level", *AREA_KEYS, *within, *measures)
    )
