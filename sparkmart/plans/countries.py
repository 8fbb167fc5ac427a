"""Country API ingest and enrichment (bronze, silver, gold).

Landed API responses keep their raw JSON body in bronze. Bodies are parsed
with a declared schema (no inference) into one row per country record,
with defaults for absent, NULL or empty values; a partial GDP lookup is
left-joined, density, size class and GDP flag are derived, and gold totals
by subregion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sparkmart.functions import bucket_label, field_or, first_key_or, first_or, mean_half_up
from sparkmart.functions.text import WHITESPACE
from sparkmart.operators.dedup import latest
from sparkmart.plans.orders import half_up_sql
from sparkmart.session import new_run_dir
from sparkmart.sources import load
from sparkmart.sources.tables import ddl
from sparkmart.sources.lake import write_layer

# One record of a country API answer. Only the currency codes (map keys)
# are read, so the map's value type is kept minimal.
COUNTRY_RECORD_DDL = (
    "name struct<common:string, official:string>, capital array<string>, population bigint, "
    "area double, region string, subregion string, "
    "currencies map<string, struct<name:string, symbol:string>>, timezones array<string>"
)


def body_schema() -> ArrayType:
    """A response body: a JSON array of country records."""
    return ArrayType(ddl(COUNTRY_RECORD_DDL))

# Population thresholds of the size classes, largest first.
POPULATION_CLASSES = [(100_000_000, "Large"), (10_000_000, "Medium")]


def bronze_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed responses into (accepted bronze rows, rejects).

    A response is accepted when its status is 200 and its body parses as a
    JSON array under the declared schema; copies of a response_id count
    once. Bronze keeps the body unparsed, with its fetch time.
    """
    unique = responses.dropDuplicates(["response_id"])
    parsed = F.from_json(F.col("body"), body_schema(), {"mode": "PERMISSIVE"})
    is_array = F.startswith(F.ltrim(F.col("body"), F.lit(WHITESPACE)), F.lit("["))
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull() & is_array & parsed.isNotNull()
    flagged = unique.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    good = flagged.where("__ok").select("response_id", "endpoint", "fetched_at", "http_status", "body")
    rejects = flagged.where(~F.col("__ok")).drop("__ok")
    return good, rejects


def flatten_countries(bronze: DataFrame) -> DataFrame:
    """One flat row per country record, with defaults ('Unknown', 0)."""
    records = bronze.select(
        "response_id", "fetched_at", F.explode(F.from_json("body", body_schema())).alias("r")
    )
    r = F.col("r")
    return records.select(
        "response_id",
        "fetched_at",
        field_or(r, "name.common", "Unknown").alias("country_name"),
        first_or(r.getField("capital"), "Unknown").alias("capital"),
        field_or(r, "population", 0).cast("bigint").alias("population"),
        field_or(r, "area", 0.0).cast("double").alias("area_km2"),
        field_or(r, "region", "Unknown").alias("region"),
        field_or(r, "subregion", "Unknown").alias("subregion"),
        first_key_or(r.getField("currencies"), "Unknown").alias("currency"),
        first_or(r.getField("timezones"), "Unknown").alias("timezone"),
    )


def country_json_ingest(responses: DataFrame) -> DataFrame:
    good, _ = bronze_responses(responses)
    return flatten_countries(good)


def ingest_countries_job(responses: DataFrame, lake_root: str) -> dict[str, int]:
    """Write bronze (raw bodies with fetch time) and the flattened rows
    (read back from bronze); count accepted and rejected responses."""
    good, rejects = bronze_responses(responses)
    write_layer(good, lake_root, "bronze", "country_responses")
    bronze = responses.sparkSession.read.parquet(f"{lake_root.rstrip('/')}/bronze/country_responses")
    write_layer(flatten_countries(bronze), lake_root, "silver", "countries_flat")
    return {"accepted": bronze.count(), "rejected": rejects.count()}


def run_country_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land bronze, write the flattened rows, and return them as written."""
    root = new_run_dir(spark, "country_json_ingest")
    ingest_countries_job(load(spark, data_dir, "country_responses"), root)
    return spark.read.parquet(f"{root}/silver/countries_flat")


def latest_country_records(flat: DataFrame) -> DataFrame:
    """Per country name, all its records from the latest response
    (latest fetched_at, ties to the larger response_id)."""
    per_response = flat.groupBy("country_name", "response_id", "fetched_at").agg(F.lit(1).alias("__x"))
    pick = latest(
        per_response, ["country_name"], [F.col("fetched_at").desc(), F.col("response_id").desc()]
    ).select("country_name", "response_id")
    return flat.join(pick, ["country_name", "response_id"], "left_semi")


def enrich_countries(flat: DataFrame, gdp: DataFrame) -> DataFrame:
    """Silver: latest record per country with GDP, density, size class."""
    cur = latest_country_records(flat)
    joined = cur.join(gdp, cur.country_name == gdp.country_name, "left").drop(gdp.country_name)
    gdp_ok = F.col("gdp_usd_billion").isNotNull()
    density = F.when(
        F.col("area_km2") != 0, F.round(F.col("population").cast("double") / F.col("area_km2"), 2)
    )
    return joined.select(
        *cur.columns,
        F.coalesce("gdp_usd_billion", F.lit(0)).cast("bigint").alias("gdp_usd_billion"),
        "gdp_growth_pct",
        density.alias("pop_density"),
        bucket_label("population", POPULATION_CLASSES, "Small").alias("pop_category"),
        gdp_ok.alias("gdp_available"),
    )


def gold_by_subregion(silver: DataFrame) -> DataFrame:
    return silver.groupBy("subregion").agg(
        F.count(F.lit(1)).alias("country_count"),
        F.sum("population").cast("bigint").alias("total_population"),
        mean_half_up("gdp_usd_billion", in_scale=0).alias("avg_gdp"),
    )


def country_enrichment(responses: DataFrame, gdp: DataFrame, lake_root: str | None = None) -> DataFrame:
    """Bronze -> silver -> gold; writes each layer when `lake_root` is given."""
    good, _ = bronze_responses(responses)
    if not lake_root:
        return gold_by_subregion(enrich_countries(flatten_countries(good), gdp))
    spark = responses.sparkSession
    write_layer(good, lake_root, "bronze", "country_responses")
    bronze = spark.read.parquet(f"{lake_root.rstrip('/')}/bronze/country_responses")
    write_layer(enrich_countries(flatten_countries(bronze), gdp), lake_root, "silver", "countries")
    silver = spark.read.parquet(f"{lake_root.rstrip('/')}/silver/countries")
    write_layer(gold_by_subregion(silver), lake_root, "gold", "countries_by_subregion")
    return spark.read.parquet(f"{lake_root.rstrip('/')}/gold/countries_by_subregion")


def run_country_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, silver and gold under a fresh run folder; return gold as written."""
    root = new_run_dir(spark, "country_enrichment")
    country_enrichment(load(spark, data_dir, "country_responses"), load(spark, data_dir, "gdp_lookup"), root)
    return spark.read.parquet(f"{root}/gold/countries_by_subregion")


# ------------------------------------------------------ reference SQL ---
# DuckDB statements of what the jobs return.

COUNTRY_RECORDS_SQL = """
accepted AS (
    SELECT DISTINCT * FROM country_responses
    WHERE http_status = 200 AND body IS NOT NULL AND ltrim(body) LIKE '[%' AND json_valid(body)
),
records AS (SELECT response_id, fetched_at, unnest(from_json(body, '["JSON"]')) AS j FROM accepted),
flat AS (
    SELECT response_id, fetched_at,
           coalesce(j ->> '$.name.common', 'Unknown') AS country_name,
           coalesce(j ->> '$.capital[0]', 'Unknown') AS capital,
           coalesce(CAST(j ->> '$.population' AS BIGINT), 0) AS population,
           coalesce(CAST(j ->> '$.area' AS DOUBLE), 0) AS area_km2,
           coalesce(j ->> '$.region', 'Unknown') AS region,
           coalesce(j ->> '$.subregion', 'Unknown') AS subregion,
           coalesce(json_keys(j -> '$.currencies')[1], 'Unknown') AS currency,
           coalesce(j ->> '$.timezones[0]', 'Unknown') AS timezone
    FROM records
)
"""

COUNTRY_JSON_INGEST_SQL = f"WITH {COUNTRY_RECORDS_SQL} SELECT * FROM flat"

COUNTRY_ENRICHMENT_JOB_SQL = f"""
WITH {COUNTRY_RECORDS_SQL},
pick AS (
    SELECT country_name, response_id FROM (SELECT DISTINCT country_name, response_id, fetched_at FROM flat)
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY fetched_at DESC, response_id DESC) = 1
),
silver AS (
    SELECT f.*, coalesce(g.gdp_usd_billion, 0) AS gdp FROM flat f JOIN pick USING (country_name, response_id)
    LEFT JOIN gdp_lookup g ON f.country_name = g.country_name
)
SELECT subregion, count(*) AS country_count, CAST(sum(population) AS BIGINT) AS total_population,
       CAST({half_up_sql("sum(gdp)", "count(*)")} AS DOUBLE) AS avg_gdp
FROM silver GROUP BY 1
"""
