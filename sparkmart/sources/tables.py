"""The warehouse's landed tables and their declared schemas.

Each table is one Parquet dataset `<data_dir>/<name>.parquet`. Readers use
the Parquet footer types; the DDL below is the schema the jobs rely on and
is used wherever data enters without a self-describing format (CSV, JSON,
streams).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ORDER_FEED_DDL = (
    "order_id bigint, customer_id bigint, product_id bigint, sales_rep_id bigint, "
    "quantity bigint, price double, currency string, order_status string, "
    "ship_region string, channel string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, is_deleted bigint, ingested_at timestamp_ntz, note string"
)
CUSTOMER_FEED_DDL = (
    "customer_id bigint, name string, email string, city string, segment string, "
    "signup_date date, updated_at timestamp_ntz"
)
PAYMENTS_DDL = (
    "payment_id bigint, order_id bigint, paid_at timestamp_ntz, amount double, "
    "currency string, method string, status string"
)
COUNTRY_RESPONSES_DDL = (
    "response_id bigint, endpoint string, fetched_at timestamp_ntz, http_status int, body string"
)

SCHEMAS = {
    "order_feed": ORDER_FEED_DDL,
    "customer_feed": CUSTOMER_FEED_DDL,
    "payments": PAYMENTS_DDL,
    "country_responses": COUNTRY_RESPONSES_DDL,
}


@functools.lru_cache(maxsize=None)
def ddl(text: str) -> StructType:
    """A StructType from DDL text (parsed once; needs an active session)."""
    return StructType.fromDDL(text)


def schema_of(name: str) -> StructType:
    """Declared schema of a landed table, as a StructType."""
    return ddl(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows and columns of one landed table (filters and projections
    applied later are pushed into the Parquet scan by Catalyst)."""
    return spark.read.parquet(table_path(data_dir, name))
