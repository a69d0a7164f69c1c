"""Read and validate the hand-edited portfolio file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_csv, isnotnull, regexp_replace

from mintmark.functions.dates import parse_day
from mintmark.functions.money import parse_decimal
from mintmark.operators.joins import join_lookup
from mintmark.sources.schemas import COLUMNS, to_ddl

FIELDS = tuple(COLUMNS["portfolio_holdings"])
HEADER = ",".join(FIELDS)

_CSV_SCHEMA = to_ddl(dict.fromkeys((*FIELDS, "misfit"), "string"))
_CSV_OPTIONS = {"columnNameOfCorruptRecord": "misfit", "escape": '"'}
# Leading spaces stop the CSV reader from detecting an opening quote, and ignoreLeadingWhiteSpace also strips tabs.
_INDENTED_FIELD = r'\G(?: ++(?="))?((?:"[^"]*+")*+[^,]*+,?)'

_REJECTION_REASON_SQL = """
    CASE WHEN misfit IS NOT NULL THEN 'wrong_field_count'
         WHEN holding_id IS NULL THEN 'bad_holding_id'
         WHEN coin_id IS NULL THEN 'missing_coin_id'
         WHEN quantity IS NULL THEN 'bad_quantity'
         WHEN acquired_date IS NULL AND has_date THEN 'bad_acquired_date'
         WHEN cost_basis_usd IS NULL THEN 'bad_cost_basis' END"""


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines into typed columns and add a rejection ``reason``, which is null for valid records.

    Blank lines and repeated headers are skipped. Otherwise valid records with a duplicate ``holding_id`` are all
    rejected, since there is no way to tell which one is correct.
    """
    records_df = lines_df.where(f"line_text NOT IN ('', '{HEADER}')")
    cleaned_line = regexp_replace("line_text", _INDENTED_FIELD, "$1")
    parsed_df = records_df.withColumn(
        "record", from_csv(cleaned_line, _CSV_SCHEMA, _CSV_OPTIONS)
    ).selectExpr(
        "line_no",
        "line_text",
        "record.misfit",
        *(f"nullif(trim(record.{name}), '') AS {name}" for name in FIELDS),
    )
    typed_df = parsed_df.withColumns(
        {
            "holding_id": expr(
                r"try_cast(regexp_substr(holding_id, r'^[+-]?\d+\z') AS bigint)"
            ),
            "quantity": parse_decimal("quantity"),
            "acquired_date": parse_day("acquired_date"),
            "cost_basis_usd": parse_decimal("cost_basis_usd"),
            "has_date": isnotnull("acquired_date"),
        }
    ).selectExpr("line_no", "line_text", *FIELDS, f"{_REJECTION_REASON_SQL} AS fault")
    duplicate_ids_df = (
        typed_df.where("fault IS NULL").groupBy("holding_id").count().where("count > 1")
    )
    return join_lookup(typed_df, duplicate_ids_df, "holding_id").selectExpr(
        "line_no",
        "line_text",
        *FIELDS,
        "coalesce(fault, if(count > 1, 'repeated_holding_id', NULL)) AS reason",
    )
