"""Week-over-week change and signal flags over weekly search-interest series.

Product, ingredient and tag series share one implementation keyed by the
entity columns. Each series holds one row per observed week, so windows
partitioned by the entity hold a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcast.functions.numeric import round_half_up, safe_ratio


def period_change(
    series: DataFrame,
    keys: list[str],
    value: str = "normalized_search_interest",
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Change from the previous observed row of each entity, ordered by date.

    Rows sharing a key and date stay separate and follow each other.
    """
    order = [F.col("date")] + [F.col(c).asc_nulls_first() for c in (tiebreak or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    current = F.col(value).cast("double")
    previous = F.lag(current).over(w)
    return series.select(
        *keys,
        F.col("date").alias("snapshot_date"),
        F.lag("date").over(w).alias("previous_snapshot_date"),
        current.alias("current_search_interest"),
        previous.alias("previous_search_interest"),
        (current - previous).alias("wow_search_interest_delta"),
    )


def pct_change(delta: str = "wow_search_interest_delta", previous: str = "previous_search_interest"):
    """delta / previous to 4 places; NULL when previous is 0 or NULL."""
    return round_half_up(safe_ratio(F.col(delta), F.col(previous)), 4)


def signal_flags(
    series: DataFrame,
    keys: list[str],
    min_weeks: int = 13,
    peak: float = 90,
    raw: str = "raw_search_interest",
    normalized: str = "normalized_search_interest",
) -> DataFrame:
    """Add whole-history signal columns per entity and a weekly peak flag per row.

    active_weeks counts rows with raw interest above 0; has_reliable_signal
    needs ``min_weeks`` of them; has_trends_signal is max(raw) > 0. Computed
    with a window instead of an aggregate joined back, so one shuffle.
    """
    w = Window.partitionBy(*keys)
    active = F.count_if(F.col(raw) > 0).over(w)
    return series.withColumns(
        {
            "active_weeks": active,
            "has_reliable_signal": active >= min_weeks,
            "has_trends_signal": F.max(raw).over(w) > 0,
            "is_weekly_peak": F.col(normalized) >= peak,
        }
    )


def tag_weekly_interest(tagged: DataFrame) -> DataFrame:
    """Unweighted mean interest per (tag, type, date) over distinct ingredient values."""
    return (
        tagged.select("tag_name", "tag_type", "date", "ingredient_name", "search_interest")
        .distinct()
        .groupBy("tag_name", "tag_type", "date")
        .agg(F.avg("search_interest").alias("tag_avg_search_interest"))
    )


def tag_period_change(weekly: DataFrame) -> DataFrame:
    """Change of each tag's average from its previous observed date."""
    w = Window.partitionBy("tag_name", "tag_type").orderBy("date")
    prev = F.lag("tag_avg_search_interest").over(w)
    out = weekly.select(
        "tag_name",
        "tag_type",
        "date",
        "tag_avg_search_interest",
        F.lag("date").over(w).alias("tag_previous_snapshot_date"),
        prev.alias("tag_previous_avg_search_interest"),
        (F.col("tag_avg_search_interest") - prev).alias("tag_wow_search_interest_delta"),
    )
    return out.withColumn(
        "tag_wow_search_interest_pct_change",
        pct_change("tag_wow_search_interest_delta", "tag_previous_avg_search_interest"),
    )


def top_movers(changes: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """Per snapshot date, the ``k`` entities whose interest rose most from their previous week.

    Only rises count; a week may have fewer than ``k``. An entity with several
    rows in a week takes one place, with its largest rise. Ties go to the
    smaller key. The per-date limit runs as a window group limit, partly
    before the shuffle, so each task ships at most ``k`` rows per date.
    """
    rise = F.col("wow_search_interest_delta").desc()
    w = Window.partitionBy("snapshot_date").orderBy(rise, *keys)
    own = Window.partitionBy("snapshot_date", *keys).orderBy(rise, F.desc("current_search_interest"))
    return (
        changes.where(F.col("wow_search_interest_delta") > 0)
        .withColumn("_own", F.row_number().over(own))
        .where(F.col("_own") == 1)
        .drop("_own")
        .withColumn("mover_rank", F.row_number().over(w))
        .where(F.col("mover_rank") <= k)
    )
