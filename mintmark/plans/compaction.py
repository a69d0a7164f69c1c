"""Compaction of the landed price history."""

from mintmark.functions.dates import day_of_millis
from mintmark.models import bronze
from mintmark.operators.versions import deduplicate_by_key
from mintmark.sources.responses import PRICE_KEY
from mintmark.sources.schemas import COLUMNS
from mintmark.storage.warehouse import Warehouse
from mintmark.storage.writes import Disposition, write

HISTORY_TABLE = "coin_market_chart_raw"
_DEDUP_ORDER = (
    "_ingested_at",
    "_load_id",
    "price_usd",
    "market_cap_usd",
    "total_volume_usd",
    "price_date",
)


def compact_history(warehouse: Warehouse) -> None:
    """Rewrite the price history, keeping only the latest committed row per coin and timestamp.

    Rows from incomplete loads are first moved to ``quarantine``, along with a record of the source table version, so
    rerunning an interrupted compaction neither loses nor duplicates them.
    """
    history = warehouse.table("landed", HISTORY_TABLE)
    prices = history.read().select(*COLUMNS[HISTORY_TABLE])
    completed_loads = bronze.completed_loads(warehouse.read_base("load_ledger"))

    quarantine = warehouse.table("quarantine", "unfinished_price_rows")
    if quarantine.notes.get("taken_from") != history.version:
        quarantine.append(
            bronze.untrusted(prices, completed_loads),
            notes={"taken_from": history.version},
        )

    deduplicated = deduplicate_by_key(
        bronze.trusted(prices, completed_loads), PRICE_KEY, _DEDUP_ORDER
    )
    write(
        history,
        deduplicated,
        Disposition.REPLACE,
        filing=warehouse.filing(day_of_millis("price_ts_ms")),
    )
