"""A Parquet dataset made of units that are delivered whole, and may be delivered again.

A unit is what arrives together and is replaced together, such as the sheet of one
workbook. Its current delivery is the one with the greatest order, and the dataset
holds exactly the rows of the current deliveries: what a newer delivery no longer
holds disappears, which a store merged by row key can't do.

Applying deliveries appends their rows and then a record of them; nothing written
before is touched. Rows count only once the record names them, so a failed run
leaves the dataset as it was and may simply be repeated. Deliveries seen before are
skipped, and of late ones only the record is kept, so neither repeats nor the
order of arrival change the dataset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators.sinks import WriteResult, write_dataset
from sheetlake.session import path_exists


class DeliveryStore:
    """Rows by unit, of which each new delivery replaces all earlier ones.

    ``unit``, ``delivery`` and ``order`` name columns; a unit that is never
    delivered again may be its own delivery.
    """

    def __init__(self, spark: SparkSession, path: str, unit: str, delivery: str, order: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.key = list(dict.fromkeys([unit, delivery]))
        self.unit, self.delivery, self.order = unit, delivery, order

    def record(self) -> DataFrame | None:
        """Every delivery applied so far and the batch it came in; None before the first."""
        path = f"{self.path}/deliveries"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _latest(self, record: DataFrame) -> DataFrame:
        """The current delivery of each unit."""
        latest = record.groupBy(F.col(self.unit).alias("_unit")).agg(
            F.max(F.struct(self.order, F.col(self.delivery).alias("_delivery"), "batch")).alias("latest"))
        columns = {self.unit: "_unit", self.delivery: "latest._delivery", "batch": "latest.batch"}
        return latest.select(*[F.col(source).alias(name) for name, source in columns.items()])

    def apply(self, deliveries: DataFrame, rows: DataFrame) -> WriteResult | None:
        """Apply deliveries (unit, delivery and order, one row each) with the rows that they hold.

        ``rows`` carry the unit and the delivery; those of other deliveries are
        ignored. A delivery without rows empties its unit. Returns None if
        everything was applied before.
        """
        batch = f"b{uuid.uuid4().hex}"
        new = deliveries.select(*dict.fromkeys([*self.key, self.order])).dropDuplicates(self.key).withColumn("batch", F.lit(batch))
        known = self.record()
        if known is not None:
            new = new.join(known, self.key, "left_anti")
        if new.isEmpty():
            return None
        current = self._latest(new if known is None else known.unionByName(new)).where(F.col("batch") == batch).drop("batch")
        written = write_dataset(rows.join(current, self.key, "left_semi"), f"{self.path}/rows", f"batch={batch}")
        write_dataset(new.drop("batch"), f"{self.path}/deliveries", f"batch={batch}")
        return written

    def read(self) -> DataFrame:
        """The rows of the current deliveries."""
        record = self.record()
        if record is None:
            raise FileNotFoundError(f"nothing was delivered to {self.path}")
        rows = self.spark.read.parquet(f"{self.path}/rows")
        return rows.join(self._latest(record), [*self.key, "batch"], "left_semi").drop("batch")

    def compact_to(self, path: str) -> DeliveryStore:
        """A new store that holds the current rows and the whole record as one batch; this one stays as it is."""
        compacted = DeliveryStore(self.spark, path, self.unit, self.delivery, self.order)
        compacted.apply(self.record().drop("batch"), self.read())
        return compacted
