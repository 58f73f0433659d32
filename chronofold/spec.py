"""Feed and fact specifications for the GMV model.

Everything that is specific to the GMV domain lives here as plain data: the
feeds and their declared schemas, the 29-column history contract, the payload
fields that decide whether a version is born, and the labels that explain why.
Operators elsewhere take these specs as arguments instead of hard-coding them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    """One change-data-capture feed: full row images, no operation flag.

    ``columns`` is the declared column order. The winner among several events
    for one key is decided by ``ts``, then ``day``, then every remaining column
    in declared order, all descending with NULLs losing.
    """

    name: str
    key: str
    schema: T.StructType
    ts: str = "transaction_datetime"
    day: str = "transaction_date"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def tie_break_columns(self, keys: list[str]) -> list[str]:
        """Columns that order events after the timestamp and the day."""
        return [c for c in self.columns if c not in (self.ts, self.day, *keys)]


PURCHASE_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("buyer_id", T.LongType()),
    T.StructField("prod_item_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("producer_id", T.LongType()),
    T.StructField("purchase_partition", T.LongType()),
    T.StructField("prod_item_partition", T.LongType()),
    T.StructField("purchase_total_value", T.DoubleType()),
    T.StructField("purchase_status", T.StringType()),
    T.StructField("transaction_datetime", T.TimestampType()),
    T.StructField("transaction_date", T.DateType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("prod_item_id", T.LongType()),
    T.StructField("purchase_id", T.LongType()),
    T.StructField("prod_item_partition", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("item_quantity", T.IntegerType()),
    T.StructField("purchase_value", T.DoubleType()),
    T.StructField("transaction_datetime", T.TimestampType()),
    T.StructField("transaction_date", T.DateType()),
])

EXTRA_INFO_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("purchase_partition", T.LongType()),
    T.StructField("subsidiary", T.StringType()),
    T.StructField("transaction_datetime", T.TimestampType()),
    T.StructField("transaction_date", T.DateType()),
])

COST_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("purchase_partition", T.LongType()),
    T.StructField("order_transaction_cost_vat_value", T.DoubleType()),
    T.StructField("order_transaction_cost_installment_value", T.DoubleType()),
    T.StructField("order_transaction_cost_date", T.DateType()),
    T.StructField("transaction_datetime", T.TimestampType()),
    T.StructField("transaction_date", T.DateType()),
])

PURCHASE_FEED = FeedSpec("purchase", "purchase_id", PURCHASE_SCHEMA)
# The item feed is keyed by purchase_id by default, or by prod_item_id in item-key mode.
ITEM_FEED = FeedSpec("product_item", "purchase_id", ITEM_SCHEMA)
# The two states have names of their own, so that a warehouse never continues one from the other.
ITEM_FEED_BY_ITEM = FeedSpec("product_item_by_item", "prod_item_id", ITEM_SCHEMA)
EXTRA_INFO_FEED = FeedSpec("purchase_extra_info", "purchase_id", EXTRA_INFO_SCHEMA)
COST_FEED = FeedSpec("transaction_cost", "purchase_id", COST_SCHEMA)

# The three feeds that make a GMV fact, in the order their states are published.
GMV_FEEDS = (PURCHASE_FEED, ITEM_FEED, EXTRA_INFO_FEED)

MONEY = T.DecimalType(18, 2)

# Statuses that make a purchase ineligible for GMV; matched exactly, case-sensitive.
CANCELLED_STATUSES = ("CANCELADA", "REEMBOLSADA")
UNKNOWN_SUBSIDIARY = "UNKNOWN"

# Components listed in missing_components, in this order, when their feed has no state yet.
MISSING_ITEM = "product_item"
MISSING_EXTRA_INFO = "purchase_extra_info"

# The twelve payload fields, in hash order. A version is born when any of them changes.
PAYLOAD_FIELDS = (
    "order_date", "release_date", "gmv_date", "purchase_status", "buyer_id", "producer_id",
    "product_id", "item_quantity", "purchase_gross_value", "subsidiary", "is_gmv_eligible",
    "gmv_amount",
)

# What change_reason says when a field differs from the version before, in its order.
FIELD_REASONS = {
    "release_date": "RELEASE_DATE_CHANGED",
    "order_date": "ORDER_DATE_CHANGED",
    "purchase_status": "STATUS_CHANGED",
    "purchase_gross_value": "VALUE_CORRECTED",
    "item_quantity": "QUANTITY_CORRECTED",
    "buyer_id": "BUYER_CHANGED",
    "producer_id": "PRODUCER_CHANGED",
    "product_id": "PRODUCT_CHANGED",
}
# A changed subsidiary either was unknown before or is restated; a part that arrives late comes last.
REASON_SUBSIDIARY_LATE = "SUBSIDIARY_ARRIVED_LATE"
REASON_SUBSIDIARY_RESTATED = "SUBSIDIARY_RESTATED"
REASON_PART_ARRIVED = "LATE_COMPONENT_ARRIVED"
REASON_NEW = "NEW"

VERSION_INITIAL = "INITIAL"
VERSION_LATE_ARRIVAL = "LATE_ARRIVAL"
VERSION_RESTATEMENT = "RESTATEMENT"

BATCH_ID_PREFIX = "gmv_daily__"

# Rows one key may bring to a join task before it is salted over several tasks.
HOT_KEY_ROWS = 1_000_000


def history_schema(ts_type: T.DataType = T.TimestampType()) -> T.StructType:
    """The 29-column GMV history contract. The partition column comes last."""
    return T.StructType([
        T.StructField("purchase_id", T.LongType()),
        T.StructField("version_number", T.IntegerType()),
        T.StructField("version_id", T.StringType()),
        T.StructField("version_type", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("gmv_date", T.DateType()),
        T.StructField("purchase_gross_value", MONEY),
        T.StructField("gmv_amount", MONEY),
        T.StructField("is_gmv_eligible", T.BooleanType()),
        T.StructField("gmv_ineligibility_reason", T.StringType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField("purchase_status", T.StringType()),
        T.StructField("buyer_id", T.LongType()),
        T.StructField("producer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("item_quantity", T.IntegerType()),
        T.StructField("is_complete", T.BooleanType()),
        T.StructField("missing_components", T.ArrayType(T.StringType())),
        T.StructField("version_valid_from_ts", ts_type),
        T.StructField("batch_id", T.StringType()),
        T.StructField("processing_date", T.DateType()),
        T.StructField("payload_hash", T.StringType()),
        T.StructField("change_reason", T.ArrayType(T.StringType())),
        T.StructField("src_purchase_event_ts", ts_type),
        T.StructField("src_product_item_event_ts", ts_type),
        T.StructField("src_extra_info_event_ts", ts_type),
        T.StructField("inserted_at", ts_type),
        T.StructField("transaction_date", T.DateType()),
    ])


HISTORY_SCHEMA = history_schema()
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Each purchase's latest stored version, kept as dated snapshots like the feed states.
VERSION_STATE = FeedSpec("latest_version", "purchase_id", HISTORY_SCHEMA)

# Columns of an assembled fact, in output order (payload_hash is added after them).
FACT_COLUMNS = [
    "purchase_id", "order_date", "release_date", "gmv_date", "purchase_gross_value",
    "gmv_amount", "is_gmv_eligible", "gmv_ineligibility_reason", "subsidiary",
    "purchase_status", "buyer_id", "producer_id", "product_id", "item_quantity",
    "is_complete", "missing_components", "version_valid_from_ts", "src_purchase_event_ts",
    "src_product_item_event_ts", "src_extra_info_event_ts",
]

# Wall-clock columns: the only ones allowed to differ between two correct runs.
WALL_CLOCK_COLUMNS = ("processing_date", "inserted_at")

# Columns hashed by the table fingerprint, in order; wall clock and reasons are left out.
FINGERPRINT_COLUMNS = (
    "purchase_id", "version_number", "version_type", "transaction_date", "order_date",
    "release_date", "gmv_date", "purchase_gross_value", "gmv_amount", "is_gmv_eligible",
    "subsidiary", "purchase_status", "buyer_id", "producer_id", "product_id", "item_quantity",
    "is_complete", "payload_hash",
)
