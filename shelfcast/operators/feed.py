"""Incremental processing of the sales feed, with duplicate, corrected and out-of-order records.

Stored records are partitioned by the ``period`` of their sale and sorted by id, so processing a batch
reads only the affected months and the id ranges around the batch's own ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfcast.functions.dates import parse_date, period_of
from shelfcast.functions.numbers import nan_to_null
from shelfcast.operators.joins import covering_range_filter, lookup_join
from shelfcast.sources.schemas import SALES_FEED
from shelfcast.sources.scratch import materialize

RECORD_KEY = ["record_id"]
STORED_RECORDS_SCHEMA = StructType([*SALES_FEED, StructField("period", IntegerType())])

Transform = Callable[[DataFrame], DataFrame]


def latest_versions(feed: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the version with the latest ``sent_at``, and replace NaN with null."""
    latest = feed.groupBy(RECORD_KEY).agg(
        max_by(struct("*"), "sent_at").alias("latest")
    )
    numeric_cols = {
        name: nan_to_null(col(name)) for name in ("item_price", "item_cnt_day")
    }
    return latest.select("latest.*").withColumns(numeric_cols)


def period_partition_filter(df: DataFrame) -> Column:
    """Build a partition-pruning filter for the periods present in ``df``."""
    return col("period").isin(
        [row.period for row in df.select("period").dropna().distinct().collect()]
    )


@dataclass(frozen=True)
class Corrections:
    """The changes in a batch: the ``accepted`` record versions and the stored versions they supersede."""

    stored: DataFrame
    accepted: DataFrame
    superseded: DataFrame

    @classmethod
    def find(cls, stored: DataFrame, batch: DataFrame) -> Corrections | None:
        """Compare a batch with the stored records. Return ``None`` if it has no new or updated records."""
        latest = latest_versions(batch).withColumn(
            "period", period_of(parse_date(col("sale_date")))
        )
        candidates = stored.filter(covering_range_filter(batch, *RECORD_KEY))
        existing = candidates.select(*RECORD_KEY, struct("*").alias("earlier"))
        is_newer = col("earlier").isNull() | (col("sent_at") > col("earlier.sent_at"))
        changes = materialize(
            lookup_join(latest, existing, RECORD_KEY).filter(is_newer)
        )
        if changes.isEmpty():
            return None
        superseded = changes.filter(col("earlier").isNotNull()).select("earlier.*")
        return cls(stored, changes.drop("earlier"), superseded)

    def restate(
        self, clean: Transform, summarize: Transform, keys: Sequence[str]
    ) -> DataFrame:
        """Recompute the summary of the corrected feed for each key that gains or loses a record.

        All records of a key must fall in one month. The summary columns are returned in a ``feed`` struct,
        which is null for keys with no remaining records. Aggregates are recomputed rather than adjusted
        by subtraction, so the result matches a full rebuild.
        """
        keys, changed = list(keys), self.accepted.unionByName(self.superseded)
        affected_keys = clean(changed).select(keys).distinct()
        stored = self.stored.filter(period_partition_filter(changed))
        upserted = stored.join(self.accepted, RECORD_KEY, "left_anti").unionByName(
            self.accepted
        )
        summary = summarize(clean(upserted).join(affected_keys, keys, "left_semi"))
        summary_struct = struct(*(name for name in summary.columns if name not in keys))
        return materialize(
            affected_keys.join(
                summary.select(*keys, summary_struct.alias("feed")), keys, "left"
            )
        )
