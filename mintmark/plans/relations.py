"""Registry of warehouse relations: their dependencies, layers and transformations."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mintmark.models import bronze, dimensions, facts, market, portfolio, silver
from mintmark.settings import DEFAULT_AS_OF
from mintmark.sources.files import read_input
from mintmark.sources.schemas import COLUMNS
from mintmark.storage.expansion import Expansion
from mintmark.storage.warehouse import BASE_TABLES, Warehouse
from mintmark.storage.writes import Filing


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse table or view.

    ``compute`` takes the relations in ``reads`` in order, followed by ``as_of`` if ``takes_as_of`` is set. A model
    without ``compute`` is stored as loaded. ``rolls_up`` lists relations that the model summarizes without reading
    them; their test failures affect the model like those of any other dependency.

    Large tables are partitioned by the month of the ``dated_by`` column. ``compute_filed`` is a variant of ``compute``
    that adds the partition labels itself, and ``compute_expansion`` returns those rows with a cheaper write strategy.
    """

    layer: str
    kind: str
    compute: Callable[..., DataFrame] | None
    reads: tuple[str, ...] = ()
    takes_as_of: bool = False
    rolls_up: tuple[str, ...] = ()
    dated_by: str | None = None
    compute_filed: Callable[..., DataFrame] | None = None
    compute_expansion: Callable[..., Expansion] | None = None

    @property
    def filing(self) -> Filing | None:
        """The model's partitioning scheme, or None if it is unpartitioned."""
        return Filing(col(self.dated_by)) if self.dated_by else None

    @property
    def inputs(self) -> tuple[str, ...]:
        """Names of the models that this model directly depends on."""
        return tuple(name for name in (*self.reads, *self.rolls_up) if name in MODELS)


_LOADS = "br_completed_loads"
_DAILY_PRICES = "stg_coin_prices_daily"
PRICE_FACT = "fct_coin_price_daily"
SNAPSHOT_FACT = "fct_coin_snapshot"
RATE_FACT = "fct_fx_rate_daily"

# Topologically ordered: every model is listed after its inputs.
MODELS = {
    _LOADS: Model("bronze", "VIEW", bronze.completed_loads, ("load_ledger",)),
    "br_coins_markets": Model(
        "bronze", "VIEW", bronze.trusted, ("coins_markets_raw", _LOADS)
    ),
    "br_coin_market_chart": Model(
        "bronze", "VIEW", bronze.trusted, ("coin_market_chart_raw", _LOADS)
    ),
    "br_fx_rates": Model("bronze", "VIEW", bronze.trusted, ("fx_rates_raw", _LOADS)),
    _DAILY_PRICES: Model(
        "silver",
        "VIEW",
        silver.daily_prices,
        ("br_coin_market_chart",),
        takes_as_of=True,
    ),
    "stg_coin_snapshots": Model(
        "silver", "VIEW", silver.snapshots, ("br_coins_markets",)
    ),
    "stg_fx_rates": Model("silver", "VIEW", silver.rates, ("br_fx_rates",)),
    "stg_fx_rates_filled": Model(
        "silver", "TABLE", silver.filled_rates, (_DAILY_PRICES, "stg_fx_rates")
    ),
    "portfolio_holdings": Model("gold", "TABLE", None),
    "dim_coin": Model(
        "gold",
        "TABLE",
        dimensions.coins,
        ("stg_coin_snapshots", _DAILY_PRICES, "br_coins_markets"),
    ),
    "dim_currency": Model("gold", "TABLE", dimensions.currencies, ("stg_fx_rates",)),
    "dim_date": Model("gold", "TABLE", dimensions.calendar, (_DAILY_PRICES,)),
    PRICE_FACT: Model(
        "gold", "TABLE", facts.price_fact, (_DAILY_PRICES,), dated_by="price_date"
    ),
    SNAPSHOT_FACT: Model(
        "gold",
        "TABLE",
        facts.snapshot_fact,
        ("stg_coin_snapshots",),
        dated_by="snapshot_date",
    ),
    RATE_FACT: Model("gold", "TABLE", facts.rate_fact, ("stg_fx_rates_filled",)),
    "mart_portfolio_value_daily": Model(
        "gold",
        "TABLE",
        portfolio.value_daily,
        ("portfolio_holdings", PRICE_FACT, RATE_FACT, "dim_coin", "dim_currency"),
        dated_by="price_date",
        compute_filed=portfolio.filed_value_daily,
        compute_expansion=portfolio.expanding_value_daily,
    ),
    "mart_portfolio_summary": Model(
        "gold",
        "TABLE",
        portfolio.summary,
        ("portfolio_holdings", PRICE_FACT, RATE_FACT, "dim_currency"),
        rolls_up=("mart_portfolio_value_daily",),
    ),
    "mart_coin_performance": Model(
        "gold",
        "TABLE",
        market.coin_performance,
        (PRICE_FACT, SNAPSHOT_FACT, RATE_FACT, "dim_coin", "dim_currency"),
    ),
    "mart_market_overview": Model(
        "gold", "TABLE", market.market_overview, (PRICE_FACT, RATE_FACT, "dim_currency")
    ),
}


@cache
def upstream(name: str) -> frozenset[str]:
    """Return all relations that ``name`` reads, directly or transitively."""
    dependencies = MODELS[name].reads if name in MODELS else ()
    return frozenset(dependencies).union(*map(upstream, dependencies))


class Relations:
    """Resolves relations by name, reading from storage where available and otherwise computing from their inputs."""

    def __init__(
        self,
        spark: SparkSession,
        read_stored: Callable[[str], DataFrame | None],
        as_of: date,
    ):
        self.spark = spark
        self.as_of = as_of
        self._stored = read_stored
        self._known: dict[str, DataFrame] = {}

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
    ) -> "Relations":
        """Return an input folder's tables, with all models defined as queries over them. Nothing is written."""
        return cls(
            spark,
            lambda name: read_input(spark, folder, name) if name in COLUMNS else None,
            as_of,
        )

    @classmethod
    def of_warehouse(
        cls, warehouse: Warehouse, as_of: date | None = None
    ) -> "Relations":
        """Return a warehouse's relations, with views evaluated at ``as_of`` (default: the last build's as-of date)."""

        def read_stored(name: str) -> DataFrame | None:
            if name in BASE_TABLES:
                return warehouse.read_base(name)
            if name not in MODELS:
                raise FileNotFoundError(
                    f"A warehouse does not keep {name}; run this on an input folder"
                )
            if MODELS[name].kind == "VIEW":
                return None
            table = warehouse.table(MODELS[name].layer, name)
            return table.read(dated_by=MODELS[name].dated_by) if table.exists else None

        as_of = as_of or warehouse.last_built_as_of()
        if as_of is None:
            raise FileNotFoundError(
                f"Nothing has been built in {warehouse.location} yet"
            )
        return cls(warehouse.spark, read_stored, as_of)

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Relations":
        """Return the relations in ``folder``, treating it as an input folder unless it is a built warehouse."""
        warehouse = Warehouse(spark, folder)
        return (
            cls.of_warehouse(warehouse)
            if warehouse.last_built_as_of()
            else cls.of_folder(spark, folder)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._known:
            stored_df = self._stored(name)
            self._known[name] = self.compute(name) if stored_df is None else stored_df
        return self._known[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        """Override a relation with ``rows`` for all subsequent lookups."""
        self._known[name] = rows

    def compute(self, name: str) -> DataFrame:
        """Build a model's query from its inputs, even if the model is already materialized."""
        return MODELS[name].compute(*self._arguments(name))

    def compute_filed(self, name: str) -> DataFrame:
        """Return the rows of ``compute`` ready for writing, with partition labels if the model is partitioned."""
        model = MODELS[name]
        if model.compute_filed:
            return model.compute_filed(*self._arguments(name))
        return (
            model.filing.label(self.compute(name))
            if model.filing
            else self.compute(name)
        )

    def compute_for_writing(self, name: str) -> DataFrame | Expansion:
        """Return the rows of ``compute_filed`` in the form that is cheapest to write."""
        compute_expansion = MODELS[name].compute_expansion
        return (
            compute_expansion(*self._arguments(name))
            if compute_expansion
            else self.compute_filed(name)
        )

    def _arguments(self, name: str) -> list[DataFrame | date]:
        inputs = [self[source] for source in MODELS[name].reads]
        return [*inputs, self.as_of] if MODELS[name].takes_as_of else inputs
