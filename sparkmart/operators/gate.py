"""A gate before a load: every landed row gets one outcome."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCEPTED = "accepted"


def judge(rows: DataFrame, key: str, arrived: str, rules: Mapping[str, str]) -> DataFrame:
    """`rows` with column `outcome`, the first of these that applies:

    * `null_key`: `key` is NULL;
    * `duplicate`: a row that is the same in all columns but `arrived` came
      earlier (of equally early ones, one is no duplicate; NULL equals NULL);
    * the name of a rule in `rules` whose SQL condition holds;
    * `accepted`.

    Rows without a key are set aside before copies are looked for, so many of
    them don't meet in one task."""
    first = Window.partitionBy(*[c for c in rows.columns if c != arrived]).orderBy(arrived)
    outcome = F.when(F.row_number().over(first) > 1, "duplicate")
    for name, condition in rules.items():
        outcome = outcome.when(F.expr(condition), name)
    keyed = rows.where(F.col(key).isNotNull()).withColumn("outcome", outcome.otherwise(ACCEPTED))
    return keyed.unionByName(rows.where(F.col(key).isNull()).withColumn("outcome", F.lit("null_key")))
