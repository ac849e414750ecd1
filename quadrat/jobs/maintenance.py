"""Idempotent jobs that update stored tables from change logs and message feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.parsing import with_point
from quadrat.operators.requests import SearchRequests
from quadrat.sources.cube_store import CubeStore
from quadrat.sources.message_ledger import MessageLedger
from quadrat.sources.records import read_points, valid_pickups
from quadrat.sources.snapshots import Delivery
from quadrat.sources.tile_store import TileStore

VALID_EDIT_SQL = """
    landmark_id IS NOT NULL AND edited_at IS NOT NULL
    AND (edit_type <=> 'delete' OR edit_type <=> 'put' AND x IS NOT NULL)
"""


def merge_feed_batch(store: CubeStore, messages: DataFrame, batch_name: str) -> None:
    """Merge the trips from a named batch of feed messages into a stored cube.

    Messages are deduplicated across batches, so a redelivered message is counted only once.
    """
    delivery = Delivery(batch_name)
    ledger = MessageLedger(store.table.spark, f"{store.table.path}/ledger")
    store.merge(valid_pickups(ledger.claim(messages, delivery)), delivery)


def filter_valid_edits(change_log: DataFrame) -> DataFrame:
    """Return the valid 'put' and 'delete' edits in a change log. Deletes have null coordinates."""
    valid_edits = with_point(change_log, "point_text").filter(VALID_EDIT_SQL)
    return valid_edits.selectExpr(
        "landmark_id AS point_id",
        "edited_at",
        "edit_id",
        *(
            f"if(edit_type = 'put', {name}, NULL) AS {name}"
            for name in ("x", "y", "kind")
        ),
    )


def apply_landmark_edits(
    store: TileStore, change_log: DataFrame, quarantine_path: str
) -> TileStore:
    """Merge valid edits into the store and overwrite ``quarantine_path`` with the invalid ones."""
    invalid_edits = (
        with_point(change_log, "point_text")
        .filter(~F.expr(VALID_EDIT_SQL))
        .select(*change_log.columns)
    )
    invalid_edits.distinct().write.mode("overwrite").parquet(quarantine_path)
    return store.apply(filter_valid_edits(change_log))


def update_and_query_store(
    store_path: str, points_path: str, change_log: DataFrame, requests: DataFrame
) -> DataFrame:
    """Merge ``change_log`` into the tile store at ``store_path``, then run the search ``requests``.

    Only the first run builds the store from ``points_path``. Later runs see all earlier edits.
    Tiles that cannot match any request are pruned. See ``SearchRequests`` for the request format.
    """
    store = TileStore(change_log.sparkSession, store_path)
    if not store.exists:
        store = store.build(
            read_points(change_log.sparkSession, points_path, traced=True)
        )
    store = apply_landmark_edits(store, change_log, f"{store_path}/unusable-edits")
    search_requests = SearchRequests(requests)
    return search_requests.answer(store.near(search_requests.boxes()))
