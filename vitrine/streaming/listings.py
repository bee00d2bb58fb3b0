"""Streaming alerts on incoming catalog listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.functions.lists import parse_raw_ingredients
from vitrine.functions.numbers import parse_price
from vitrine.models.ingredients import get_prohibited_substances
from vitrine.operators.joins import lookup_join
from vitrine.storage.scratch import cached
from vitrine.storage.warehouse import Warehouse
from vitrine.streaming.job import LIVE_NAMESPACE, StreamJob


class ProhibitedAlerts(StreamJob):
    """Emit one alert when a cosmetics product first lists a prohibited substance."""

    name = "prohibited_alerts"
    source = "cosmetics_products"

    def __init__(self, warehouse: Warehouse, annexes: DataFrame):
        super().__init__(warehouse)
        self.annexes = annexes

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        ingredient = F.explode(parse_raw_ingredients("ingredients")).alias("ingredient")
        ingredients_df = stream_df.dropna(subset=["brand", "name"]).select(
            "brand", "name", "loaded_at", ingredient
        )
        return ingredients_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            return
        keys = ["brand", "name", "ingredient"]
        alerts_df = lookup_join(
            batch_df, get_prohibited_substances(self.annexes), ["ingredient"]
        )
        alerts_df = alerts_df.groupBy(*keys).agg(
            F.min("loaded_at").alias("first_seen_at")
        )
        self.table.append(
            (
                alerts_df.join(self.table.read(), keys, "left_anti")
                if self.table.exists()
                else alerts_df
            ),
            batch_id,
        )


class PriceAlerts(StreamJob):
    """Emit an alert when a shop listing's price changes by at least 10% from its last known price.

    Each micro-batch is first aggregated to the minimum price per listing and load time, so frequently repeated
    listings do not cause skew. It looks up only its own listings in `last_prices` and appends only their new prices.
    That state table is compacted periodically to remove superseded prices.
    """

    name = "price_alerts"
    source = "skincare_products"
    change_percent = 10
    batches_per_compaction = 100

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.last_prices = warehouse.table(LIVE_NAMESPACE, "last_prices")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        prices_df = stream_df.select(
            "product_url", "loaded_at", parse_price(F.col("price")).alias("price")
        )
        return prices_df.filter(
            "product_url IS NOT NULL AND price > 0"
        ).writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.last_prices.has_applied(batch_id):
            return
        with cached(
            batch_df.groupBy("product_url", "loaded_at").agg(
                F.min("price").alias("price")
            )
        ) as new_prices_df:
            state_df = (
                self.last_prices.read()
                if self.last_prices.exists()
                else new_prices_df.limit(0)
            )
            previous_prices_df = _get_latest_prices(
                state_df.join(new_prices_df, "product_url", "left_semi")
            )
            listing_window = Window.partitionBy("product_url").orderBy("loaded_at")
            changes_df = new_prices_df.unionByName(previous_prices_df).select(
                "product_url",
                "loaded_at",
                F.lag("loaded_at").over(listing_window).alias("previous_loaded_at"),
                F.lag("price").over(listing_window).alias("old_price"),
                F.col("price").alias("new_price"),
            )
            alerts_df = changes_df.filter(
                f"abs(new_price - old_price) * 100 >= old_price * {self.change_percent}"
            )
            # Commit alerts before state. After a crash in between, the retry recomputes and overwrites the same alerts.
            self.table.append(alerts_df, batch_id)
            if (batch_id + 1) % self.batches_per_compaction:
                self.last_prices.append(_get_latest_prices(new_prices_df), batch_id)
            else:
                self.last_prices.replace(
                    _get_latest_prices(new_prices_df.unionByName(state_df)),
                    batch=batch_id,
                )


def _get_latest_prices(prices_df: DataFrame) -> DataFrame:
    latest_df = prices_df.groupBy("product_url").agg(
        F.max(F.struct("loaded_at", "price")).alias("latest")
    )
    return latest_df.select("product_url", "latest.*")
