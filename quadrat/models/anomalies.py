"""Score pickups by the rarity of their location and time to detect faulty records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrat.functions.grid import clamp_sql, explode_to_neighbour_cells
from quadrat.operators.skew import broadcast_or_salted_join
from quadrat.workspace import materialise

CELL_SIZE = 0.01
NEIGHBOUR_RADIUS_CELLS = 2

# A district is 8 cells wide, and a region is 128 cells wide.
DISTRICT_BITS = 3
REGION_BITS = 7
HOUR_PRIOR = 100


def score_pickups(pickups: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` with its surprisal in bits, by component and summed as ``anomaly_score``.

    * ``place_bits``: rarity of pickups in the wider region and the neighbouring cells. The pickup's
      own cell is excluded from the neighbours, so a frequent placeholder like (0,0) stands out.
    * ``date_bits``: rarity of the year and the date.
    * ``hour_bits``: rarity of the hour within the district, smoothed towards the global hourly
      distribution where the district has few pickups.

    A null position or timestamp is treated as an unseen value. The table is scanned twice: once to
    compute the frequencies, and once to look them up.
    """
    binned = pickups.selectExpr(
        key,
        *(
            f"nvl2({axis}, floor({clamp_sql(axis)} / {CELL_SIZE}D), NULL) AS c{axis}"
            for axis in "xy"
        ),
        "unix_date(date(ts)) AS day",
        "hour(ts) AS hour",
    ).selectExpr(
        "*",
        *(f"c{axis} >> {DISTRICT_BITS} AS district_{axis}" for axis in "xy"),
        *(f"c{axis} >> {REGION_BITS} AS region_{axis}" for axis in "xy"),
    )
    counts = materialise(
        binned.groupBy(*binned.columns[1:]).agg(F.count("*").alias("n"))
    )
    total = (counts.agg(F.sum("n")).collect()[0][0] or 0) + 1

    scored = binned
    for compute_shares in (
        _compute_location_shares,
        _compute_date_shares,
        _compute_hour_shares,
    ):
        shares = compute_shares(counts, total)
        scored = broadcast_or_salted_join(
            scored, materialise(shares), shares.columns[:-1], "left"
        )
    unseen_share = f"{0.5 / total!r}D"
    return scored.selectExpr(
        key,
        f"-log2(coalesce(place_share, {unseen_share} * {unseen_share})) AS place_bits",
        f"-log2(coalesce(date_share, {unseen_share} * {unseen_share})) AS date_bits",
        "-log2(coalesce(hour_share, 1 / 24)) AS hour_bits",
    ).selectExpr("*", "place_bits + date_bits + hour_bits AS anomaly_score")


def _compute_location_shares(counts: DataFrame, total: int) -> DataFrame:
    cell_keys = ["cx", "cy"]
    region_keys = ["region_x", "region_y"]
    cells = (
        counts.filter("cx IS NOT NULL")
        .groupBy(*cell_keys, *region_keys)
        .agg(F.sum("n").alias("n"))
    )
    regions = cells.groupBy(*region_keys).agg(F.sum("n").alias("n"))
    local_counts = (
        explode_to_neighbour_cells(cells, cell_keys, NEIGHBOUR_RADIUS_CELLS)
        .groupBy(*cell_keys)
        .agg(F.sum("n").alias("nearby"))
    )
    regional_counts = (
        explode_to_neighbour_cells(regions, region_keys, 1)
        .groupBy(*region_keys)
        .agg(F.sum("n").alias("wider"))
    )
    share_sql = f"wider / {total} * (nearby - n + 1) / {total}"
    return (
        cells.join(local_counts, cell_keys)
        .join(regional_counts, region_keys)
        .selectExpr(*cell_keys, f"{share_sql} AS place_share")
    )


def _compute_date_shares(counts: DataFrame, total: int) -> DataFrame:
    """Multiply each date's share by its year's share, since clocks are often off by whole years."""
    daily_counts = (
        counts.filter("day IS NOT NULL").groupBy("day").agg(F.sum("n").alias("n"))
    )
    year_total_sql = "sum(n) OVER (PARTITION BY year(date_from_unix_date(day)))"
    return daily_counts.selectExpr(
        "day", f"{year_total_sql} / {total} * n / {total} AS date_share"
    )


def _compute_hour_shares(counts: DataFrame, total: int) -> DataFrame:
    district_keys = ["district_x", "district_y"]
    hourly_counts = (
        counts.dropna().groupBy(*district_keys, "hour").agg(F.sum("n").alias("n"))
    )
    global_shares = hourly_counts.groupBy("hour").agg(
        (F.sum("n") / total).alias("overall")
    )
    district_total = F.sum("n").over(Window.partitionBy(*district_keys))
    smoothed_share = (F.col("n") + HOUR_PRIOR * F.col("overall")) / (
        district_total + HOUR_PRIOR
    )
    joined = hourly_counts.join(F.broadcast(global_shares), "hour")
    return joined.select(*district_keys, "hour", smoothed_share.alias("hour_share"))
