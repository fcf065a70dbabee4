"""Value orders on a stream while rate versions arrive in any order.

State is kept in Spark's state store for each currency and salt: all versions of the
rate, and the orders seen so far in daily pieces.  A new order takes the version in
force at its time.  A version that arrives late changes what orders behind it are worth;
only the pieces it reaches are read again, and the differences leave as signed changes.
Salts spread a busy currency over tasks; every version is copied to each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rill.functions.time import epoch, epoch_us_of
from rill.streaming.state import pack, unpack

DAY_US = 86_400_000_000
NEVER = np.iinfo(np.int64).max
#: Tasks over which one currency's orders are spread.
SALTS = 16
_ORDER = ["id", "user", "has_user", "at", "number", "known"]
_CHANGE = "user bigint, has_user boolean, day bigint, orders bigint, revenue bigint, order_id bigint, valued boolean"


class OrderValues(StatefulProcessor):
    """Signed changes of the orders' number and value for each user and day, and of the orders without a value."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.versions = handle.getValueState("versions", "rows binary")
        self.orders = handle.getMapState("orders", "day bigint, first bigint", "rows binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        batch = pd.concat(rows)
        fresh, orders = batch[~batch["is_order"]], batch[batch["is_order"]]
        known = self._versions()
        if len(fresh):
            now = pd.concat([known, fresh[known.columns]]).drop_duplicates("id").sort_values(["at", "id"])
            self.versions.update((pack(now),))
            later = known["at"][known["at"] > fresh["at"].max()]
            start, end = fresh["at"].min(), later.min() if len(later) else NEVER
            for piece in [k for k in self.orders.keys() if start // DAY_US <= k[0] <= end // DAY_US]:
                yield self._changes(unpack(self.orders.getValue(piece)[0]), known, now)
            known = now
        if len(orders):
            for day, piece in orders.groupby(orders["at"] // DAY_US):
                self.orders.updateValue((int(day), int(piece["id"].min())), (pack(piece[_ORDER]),))
            yield self._changes(orders, None, known)

    def _versions(self) -> pd.DataFrame:
        if self.versions.exists():
            return unpack(self.versions.get()[0])
        return pd.DataFrame({"at": np.array([], np.int64), "id": np.array([], np.int64),
                             "number": np.array([], np.int64), "known": np.array([], bool)})

    @staticmethod
    def _valued(orders: pd.DataFrame, versions: pd.DataFrame) -> pd.DataFrame:
        """``revenue`` and ``valued`` of each order under ``versions``, which are in order of time and id."""
        place = np.searchsorted(versions["at"].to_numpy(), orders["at"].to_numpy(), side="right")
        rate = np.concatenate(([0], versions["number"]))[place]
        valued = np.concatenate(([False], versions["known"])).astype(bool)[place] & orders["known"].to_numpy(bool)
        return orders.assign(revenue=np.where(valued, orders["number"].to_numpy() * rate, 0), valued=valued)

    def _changes(self, orders: pd.DataFrame, before: pd.DataFrame | None, now: pd.DataFrame) -> pd.DataFrame:
        """What the orders add to the totals, less what they added under the versions known before."""
        made = self._valued(orders, now).assign(orders=1)
        if before is not None:
            old = self._valued(orders, before).assign(orders=-1)
            differs = ((made["revenue"] != old["revenue"]) | (made["valued"] != old["valued"])).to_numpy()
            old["revenue"] = -old["revenue"]
            made = pd.concat([made[differs], old[differs]])
        made["day"] = made["at"] // DAY_US
        made["order_id"] = made["id"].where(~made["valued"], 0)  # only orders without a value leave one by one
        keys = ["user", "has_user", "day", "order_id", "valued"]
        totals = made.groupby(keys, as_index=False)[["orders", "revenue"]].sum()
        return totals[["user", "has_user", "day", "orders", "revenue", "order_id", "valued"]]

    def close(self) -> None:
        """Nothing to close: the state store belongs to Spark."""


def value_changes(orders: DataFrame, rates: DataFrame, salts: int = SALTS) -> DataFrame:
    """Changes of order totals as ``valued, user_id, day, orders, revenue, order_id``, from two streams in any order.

    An order counts once, however often it is delivered.  It is worth its amount times the
    rate of its exact currency in force at ``arrival_time``, ties to the greatest
    ``rate_id``.  While it has no version or a null in either factor, ``valued`` is false
    and ``order_id`` names it.  Sums of all changes so far are the totals so far.
    """
    once = orders.dropDuplicates(["order_id"])
    probes = once.select(
        "currency", F.pmod(F.xxhash64("order_id"), F.lit(salts)).cast("int").alias("salt"), F.lit(True).alias("is_order"),
        F.col("order_id").alias("id"), F.coalesce("user_id", F.lit(0)).cast("bigint").alias("user"),
        F.col("user_id").isNotNull().alias("has_user"), epoch_us_of("arrival_time").alias("at"),
        F.coalesce("amount", F.lit(0)).cast("bigint").alias("number"), F.col("amount").isNotNull().alias("known"))
    versions = rates.select(
        F.col("r_currency").alias("currency"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
        F.lit(False).alias("is_order"), F.col("rate_id").alias("id"), F.lit(0).cast("bigint").alias("user"),
        F.lit(False).alias("has_user"), epoch_us_of("rate_time").alias("at"),
        F.coalesce("r_rate", F.lit(0)).cast("bigint").alias("number"), F.col("r_rate").isNotNull().alias("known"))
    changes = probes.unionByName(versions).groupBy("currency", "salt").transformWithStateInPandas(
        OrderValues(), _CHANGE, "Append", "None")
    return changes.select(
        "valued", F.when(F.col("has_user"), F.col("user")).alias("user_id"),
        F.timestamp_add("DAY", F.col("day"), epoch()).cast("date").alias("day"), "orders", "revenue",
        F.when(~F.col("valued"), F.col("order_id")).alias("order_id"))
