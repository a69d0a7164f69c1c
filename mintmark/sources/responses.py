"""Validate fetched API responses and transform the valid ones into rows for the landed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from mintmark.functions.dates import day_of_millis
from mintmark.functions.json_bodies import parse_body
from mintmark.functions.money import STORAGE_DECIMAL, parse_decimal
from mintmark.operators.versions import deduplicate_by_key
from mintmark.sources.schemas import COLUMNS, MARKET_DECIMALS, MARKET_FIELDS, to_ddl

PRICE_KEY = ("coin_id", "price_ts_ms")
RATE_KEY = ("rate_date", "base", "quote")
RESPONSE_DEDUP_ORDER = ("_ingested_at", "_response_id")
ALREADY_COMPLETED = "load_already_completed"

# Maps each array in a price history response to its output column.
SERIES = {
    "prices": "price_usd",
    "market_caps": "market_cap_usd",
    "total_volumes": "total_volume_usd",
}

_LINEAGE_EXPRS = (
    "run_ts AS _ingested_at",
    "load_id AS _load_id",
    "response_id AS _response_id",
)
_LINEAGE_COLUMNS = ("_ingested_at", "_load_id", "_response_id")


@dataclass(frozen=True)
class BodySchema:
    """Schema of a response body: its object fields, and whether it is an array of objects or a single object."""

    fields: dict[str, str]
    is_array: bool
    arrays_as_text: bool = False

    @property
    def schema(self) -> str:
        """The Spark DDL type of the full response body."""
        struct_type = f"struct<{to_ddl(self.fields)}>"
        return f"array<{struct_type}>" if self.is_array else struct_type


# Decimals are read as strings and cast individually, so a malformed number does not affect other fields.
MARKET_BODY = BodySchema(
    {
        name: "string" if dtype == STORAGE_DECIMAL else dtype
        for name, dtype in MARKET_FIELDS.items()
    },
    True,
)
# Points are kept as JSON strings, e.g. [1709337600000,"0.5"], to preserve whether the timestamp was sent as an integer.
CHART_BODY = BodySchema(
    dict.fromkeys(SERIES, "array<string>"), False, arrays_as_text=True
)
FX_BODY = BodySchema(dict.fromkeys(("date", "base", "quote", "rate"), "string"), True)


def validate_responses(
    df: DataFrame, body_schema: BodySchema, completed_loads_df: DataFrame | None = None
) -> DataFrame:
    """Add each response's parsed ``payload`` and a rejection ``reason``, which is null for valid responses.

    Parsing is skipped for failed requests and already completed loads. Responses are repartitioned first because
    parsing costs far more than the shuffle, and bodies compress too well to produce enough input splits.
    """
    if completed_loads_df is None:
        flagged_df = df.withColumn("is_completed", lit(False))
    else:
        flagged_df = df.join(
            completed_loads_df.selectExpr("load_id", "true AS is_completed"),
            "load_id",
            "left",
        )
    malformed_sql = "payload IS NULL" + (
        " OR exists(payload, item -> item IS NULL)" if body_schema.is_array else ""
    )
    should_parse = expr("http_status = 200 AND is_completed IS NOT TRUE")
    payload = when(
        should_parse, parse_body("body", body_schema.schema, body_schema.arrays_as_text)
    )
    parsed_df = flagged_df.repartition("response_id").withColumn("payload", payload)
    return parsed_df.selectExpr(
        *df.columns,
        "payload",
        f"""CASE WHEN http_status != 200 THEN 'request_failed'
                 WHEN is_completed THEN '{ALREADY_COMPLETED}'
                 WHEN body IS NULL THEN 'no_body'
                 WHEN {malformed_sql} THEN 'malformed_body' END AS reason""",
    )


def _explode_usable(
    validated_df: DataFrame, generator_sql: str, *columns: str
) -> DataFrame:
    """Apply a generator expression to the payloads of valid responses.

    Rejected payloads are set to null rather than filtered out, because predicate pushdown would evaluate the parser
    again. For the same reason, callers use outer generators, from which Spark does not infer a filter.
    """
    payloads_df = validated_df.selectExpr(
        *_LINEAGE_EXPRS, *columns, "if(reason IS NULL, payload, NULL) AS payload"
    )
    return payloads_df.selectExpr(*_LINEAGE_COLUMNS, *columns, generator_sql)


def extract_snapshot_objects(validated_df: DataFrame) -> DataFrame:
    """Explode valid market responses into one row per object, leaving decimal fields as strings."""
    items_df = _explode_usable(
        validated_df, "posexplode_outer(payload) AS (position, item)"
    )
    return items_df.where("position IS NOT NULL").select("item.*", *_LINEAGE_COLUMNS)


def snapshot_rows(validated_df: DataFrame) -> DataFrame:
    """Build ``coins_markets_raw`` rows, each with its ``_response_id`` and an ``_unreadable_numbers`` count."""
    typed_df = extract_snapshot_objects(validated_df).withColumns(
        {name: parse_decimal(name) for name in MARKET_DECIMALS}
        | {"_sent": expr(_count_non_null_sql(MARKET_DECIMALS))}
    )
    parse_failures_sql = (
        f"_sent - ({_count_non_null_sql(MARKET_DECIMALS)}) AS _unreadable_numbers"
    )
    return typed_df.selectExpr(
        *COLUMNS["coins_markets_raw"], "_response_id", parse_failures_sql
    )


def _count_non_null_sql(columns: tuple[str, ...]) -> str:
    return " + ".join(f"int({name} IS NOT NULL)" for name in columns)


def price_rows(validated_df: DataFrame) -> DataFrame:
    """Build ``coin_market_chart_raw`` rows, with ``_response_id``, from the latest response per coin and timestamp.

    The three arrays of a response may differ in length and order, so they are aligned by timestamp, not by position.
    A single aggregation selects each measure's last point from the latest response that has one. The measure is null
    unless that response is also the latest for the timestamp, so a row never mixes values from two responses.
    """
    arrays_sql = ", ".join(f"payload.{name}" for name in SERIES)
    series_df = _explode_usable(
        validated_df, f"posexplode(array({arrays_sql})) AS (series, points)", "coin_id"
    )
    points_df = (
        series_df.selectExpr(
            "* EXCEPT (points)", "posexplode_outer(points) AS (position, point)"
        )
        .selectExpr(
            "* EXCEPT (point)",
            r"try_cast(regexp_substr(point, r'(?<=^\[)-?\d++(?=[,\]])') AS bigint) AS price_ts_ms",
            r"""regexp_extract(point, r'^\[-?\d++,("?)([^",\]]*+)\1[,\]]', 2) AS digits""",
        )
        .where("price_ts_ms IS NOT NULL")
    )
    order_sql = ", ".join(RESPONSE_DEDUP_ORDER)
    aligned_df = points_df.groupBy(*PRICE_KEY).agg(
        expr(f"max(struct({order_sql}, _load_id)) AS origin"),
        *(
            expr(
                f"max(struct({order_sql}, position, digits)) FILTER (WHERE series = {index}) AS {measure}"
            )
            for index, measure in enumerate(SERIES.values())
        ),
    )
    return aligned_df.select(
        *PRICE_KEY,
        day_of_millis("price_ts_ms").alias("price_date"),
        *(
            when(
                expr(f"{name}._response_id = origin._response_id"),
                parse_decimal(f"{name}.digits"),
            ).alias(name)
            for name in SERIES.values()
        ),
        *(f"origin.{name}" for name in _LINEAGE_COLUMNS),
    )


def rate_rows(validated_df: DataFrame) -> DataFrame:
    """Build ``fx_rates_raw`` rows, keeping the latest response's last parseable rate per raw date and currency pair."""
    items_df = _explode_usable(
        validated_df, "posexplode_outer(payload) AS (position, item)"
    )
    rates_df = items_df.select(
        expr("item.date AS rate_date"),
        "item.base",
        "item.quote",
        parse_decimal("item.rate").alias("rate"),
        *_LINEAGE_COLUMNS,
        "position",
    ).dropna(subset=[*RATE_KEY, "rate"])
    return deduplicate_by_key(
        rates_df, RATE_KEY, (*RESPONSE_DEDUP_ORDER, "position")
    ).drop("position")
