"""Apply price corrections from later versions of candles, which silver ignores because it keeps the first arrival."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from moodmarket.feeds import ARRIVAL_ID_COLUMN, PRICES
from moodmarket.functions.market import PRICE_COLUMNS
from moodmarket.functions.time import utc_date
from moodmarket.operators.dedup import ascending_nulls_last
from moodmarket.operators.quality import drop_invalid, find_violations
from moodmarket.sources.location import materialize_to_parquet
from moodmarket.sources.tables import DatedTable
from moodmarket.sources.warehouse import Warehouse


def corrected_prices(warehouse: Warehouse) -> DatedTable:
    """Return the table that holds the latest complete version of each candle."""
    schema = StructType([*PRICES.record, StructField(ARRIVAL_ID_COLUMN, LongType())])
    return warehouse.dated_table("corrected_prices", schema, utc_date("timestamp"))


def merge_corrections(warehouse: Warehouse, candles: DataFrame) -> None:
    """Upsert a batch's complete candles into `corrected_prices`. Idempotent, and batches may arrive in any order."""
    table = corrected_prices(warehouse)
    table.upsert(
        drop_invalid(candles, PRICES.bronze_rules),
        PRICES.key,
        version=ARRIVAL_ID_COLUMN,
    )
    warehouse.register("corrected_prices", table)


def with_donor_prices(
    invalid_candles: DataFrame,
    versions: DataFrame,
    order_cols: Sequence[str] = (ARRIVAL_ID_COLUMN,),
) -> DataFrame:
    """Add each invalid candle's first complete version by `order_cols` as `donor`, and use that version's prices."""
    donor = F.min_by(
        F.struct(*dict.fromkeys([*order_cols, *PRICE_COLUMNS])),
        ascending_nulls_last(order_cols),
    )
    candidates = drop_invalid(versions, PRICES.bronze_rules).join(
        invalid_candles, list(PRICES.key), "left_semi"
    )
    return _coalesce_donor_prices(
        invalid_candles, candidates.groupBy(*PRICES.key).agg(donor.alias("donor"))
    )


def find_repairs(silver_prices: DataFrame, candles: DataFrame) -> DataFrame:
    """Return silver candles with a missing price, repaired from their first complete version where one exists.

    `recovered` flags whether one was found, and `donor_arrival_id` identifies it. Versions are never mixed.
    """
    return with_donor_prices(
        find_violations(silver_prices, PRICES.bronze_rules), candles
    ).select(
        *PRICES.key,
        *PRICE_COLUMNS,
        F.isnotnull("donor").alias("recovered"),
        F.col(f"donor.{ARRIVAL_ID_COLUMN}").alias("donor_arrival_id"),
    )


def recover_candles(silver_prices: DatedTable, candles: DataFrame) -> DataFrame:
    """Repair the stored silver table from the landed candles and return the `find_repairs` report."""
    silver_prices.finish_revision()
    # Materialize the report first, because it reads files that the repair replaces.
    report = materialize_to_parquet(find_repairs(silver_prices.read(), candles))
    repairs = report.filter("recovered").select(
        *PRICES.key, F.struct(*PRICE_COLUMNS).alias("donor")
    )
    silver_prices.revise(
        silver_prices.partitions_of(repairs),
        lambda existing: _coalesce_donor_prices(existing, repairs),
    )
    return report


def _coalesce_donor_prices(candles: DataFrame, donors: DataFrame) -> DataFrame:
    joined = candles.join(donors, list(PRICES.key), "left")
    return joined.withColumns(
        {price: F.coalesce(f"donor.{price}", price) for price in PRICE_COLUMNS}
    )
