"""List the points in each shape, in ascending order of id.

Shapes that fit on one page need a single aggregation. Only larger shapes are globally sorted and
paginated, so no task collects more than one page of pairs per group.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.operators.ordering import number_rows
from quadrat.operators.regions import LEVEL_BITS, Regions
from quadrat.operators.shapes import Shapes
from quadrat.operators.skew import bounded_lookup_join
from quadrat.workspace import as_table

PAGE_SIZE = 2**16


def build_member_pages(
    regions: Regions, shapes: Shapes, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Split each shape's members into zero-based pages of ``page_size``; the last may be shorter.

    Returns ``shape_id``, ``page``, ``n`` and the comma-separated ``member_ids``. Row size is
    bounded regardless of shape size, so prefer this for shapes that span the map.
    """
    single_page, multi_page = _paginate_members(
        regions, shapes, page_size, places_too=False
    )
    return single_page if multi_page is None else single_page.unionByName(multi_page)


def build_member_lists(
    regions: Regions,
    shapes: Shapes,
    page_size: int = PAGE_SIZE,
    places_too: bool = False,
) -> DataFrame:
    """Return ``shape_id``, ``n`` and all ``member_ids`` for each non-empty shape.

    With ``places_too``, ``member_points`` lists each member's ``x y`` in the same order.
    """
    single_page, multi_page = _paginate_members(regions, shapes, page_size, places_too)
    member_lists = single_page.drop("page")
    if multi_page is None:
        return member_lists
    concat_exprs = (
        F.expr(
            f"concat_ws(',', sort_array(collect_list((page, {name}))).{name}) AS {name}"
        )
        for name in member_lists.drop("shape_id", "n").columns
    )
    return member_lists.union(
        multi_page.groupBy("shape_id").agg(F.sum("n"), *concat_exprs)
    )


def _paginate_members(
    regions: Regions, shapes: Shapes, page_size: int, places_too: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pages of shapes guaranteed to fit on one, and the pages of the rest (or ``None``).

    The point counts of the coarse regions a shape intersects give an upper bound on its members.
    """

    def find_members(shape_rows: DataFrame) -> DataFrame:
        pairs = regions.pairs(replace(shapes, rows=shape_rows))
        return pairs.select("shape_id", "point_id", *(["x", "y"] if places_too else []))

    def build_single_pages(shape_rows: DataFrame) -> DataFrame:
        return _format_pages(find_members(shape_rows).selectExpr("*", "0L AS page"))

    if regions.point_count <= page_size:
        return build_single_pages(shapes.rows), None
    coarse_matches = regions.assign(
        shapes, to_level=(page_size.bit_length() - 1) // LEVEL_BITS - 1
    )
    size_bounds = as_table(
        coarse_matches.groupBy(shapes.rows.columns).agg(
            F.sum("region_n").alias("at_most")
        )
    )
    single_page = build_single_pages(size_bounds.filter(F.col("at_most") <= page_size))
    large_shapes = size_bounds.filter(F.col("at_most") > page_size)
    if not (large_count := large_shapes.count()):
        return single_page, None
    numbered = number_rows(find_members(large_shapes), ["shape_id", "point_id"]).rows
    start_positions = numbered.groupBy("shape_id").agg(F.min("position").alias("first"))
    paginated = bounded_lookup_join(
        numbered, start_positions, ["shape_id"], large_count
    ).selectExpr(
        "* EXCEPT (position, first)", f"(position - first) DIV {page_size} AS page"
    )
    return single_page, _format_pages(paginated)


def _format_pages(pairs: DataFrame) -> DataFrame:
    """Aggregate members into comma-separated lists, one row per ``shape_id`` and ``page``."""
    if "x" in pairs.columns:
        members_sql = "sort_array(collect_list((point_id, concat(x, ' ', y) AS place)))"
        array_exprs = {
            "member_ids": f"{members_sql}.point_id",
            "member_points": f"{members_sql}.place",
        }
    else:
        array_exprs = {"member_ids": "sort_array(collect_list(point_id))"}
    concat_exprs = (
        f"concat_ws(',', CAST({sql} AS ARRAY<STRING>)) {name}"
        for name, sql in array_exprs.items()
    )
    return pairs.groupBy("shape_id", "page").agg(
        F.count("*").alias("n"), *map(F.expr, concat_exprs)
    )
