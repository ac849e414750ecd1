"""Select locations using the greedy maximum coverage algorithm."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.grid import explode_to_neighbour_cells
from quadrat.workspace import materialise, create_small_df

PICK_SCHEMA = "pick_no int, gx long, gy long, gained long, covered long"

Cell = tuple[int, int]


def greedy_cover(counts: DataFrame, picks: int, reach: int) -> DataFrame:
    """Repeatedly pick the occupied cell that covers the most uncovered points.

    ``counts`` has the point count ``n`` per cell ``gx``, ``gy``, and a pick covers the cells up to
    ``reach`` steps away. Returns ``pick_no``, the cell, the marginal gain ``gained`` and the
    running total ``covered``. Ties are broken by lowest ``gx``, then ``gy``.

    A pick lowers the gain of at most ``(4 * reach + 1) ** 2`` candidates. Among ``picks`` times
    that many top candidates, one is therefore always unaffected and outranks all the rest. Spark
    scores every candidate, and only this shortlist, bounded by the arguments, is collected.
    """
    counts = materialise(counts)
    cells = counts.selectExpr("struct(gx, gy, n) AS cell", "gx", "gy")
    coverage_pairs = explode_to_neighbour_cells(cells, ["gx", "gy"], reach)
    top_candidates = (
        coverage_pairs.groupBy("gx", "gy")
        .agg(
            F.expr("sum(cell.n) AS gain"),
            F.expr("bool_or(cell.gx = gx AND cell.gy = gy) AS occupied"),
        )
        .filter("occupied")
        .orderBy(F.desc("gain"), "gx", "gy")
        .limit(picks * (4 * reach + 1) ** 2)
    )
    shortlist = (
        coverage_pairs.join(F.broadcast(top_candidates), ["gx", "gy"], "left_semi")
        .groupBy("gx", "gy")
        .agg(F.collect_list("cell"))
        .collect()
    )
    neighbourhoods = {
        (gx, gy): {(x, y): n for x, y, n in cells} for gx, gy, cells in shortlist
    }
    selected = _select_cells_greedily(neighbourhoods, picks)
    running_totals = accumulate(gain for _, gain in selected)
    rows = [
        (pick_no, *cell, gain, total)
        for pick_no, ((cell, gain), total) in enumerate(
            zip(selected, running_totals), start=1
        )
    ]
    return create_small_df(counts.sparkSession, rows, PICK_SCHEMA)


def _select_cells_greedily(
    neighbourhoods: dict[Cell, dict[Cell, int]], picks: int
) -> list[tuple[Cell, int]]:
    selected: list[tuple[Cell, int]] = []
    covered: set[Cell] = set()

    def marginal_gain(candidate: Cell) -> int:
        return sum(
            n for cell, n in neighbourhoods[candidate].items() if cell not in covered
        )

    while neighbourhoods and len(selected) < picks:
        best_cell = max(sorted(neighbourhoods), key=marginal_gain)
        if marginal_gain(best_cell) == 0:
            break
        selected.append((best_cell, marginal_gain(best_cell)))
        covered.update(neighbourhoods[best_cell])
    return selected
