"""Streaming job definitions for a shop, wired to its inboxes, static tables and output paths."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from commerce_lake.analytics.baskets import SESSION_GAP_SECONDS
from commerce_lake.functions.money import as_double
from commerce_lake.incremental.silver_loads import rebuild_clients
from commerce_lake.operators.keys import union_by_name
from commerce_lake.plans.shop import Shop
from commerce_lake.schemas import CLIENT_FEED, PURCHASE_FEED, Table
from commerce_lake.sources.catalog import ServingDatabase
from commerce_lake.sources.feeds import read_inbox
from commerce_lake.sources.loads import LoadStore
from commerce_lake.sources.scratch import materialize_as_table
from commerce_lake.streaming import cleaning, clients, kpis, landing, sales
from commerce_lake.streaming.runner import Stages


class StreamJob(NamedTuple):
    """A job's stream writers, output reader and input dependencies."""

    streams: list[DataStreamWriter]
    stored: Callable[[], DataFrame]
    follows_cleaning: bool = False
    feeds: tuple[Table, ...] = (PURCHASE_FEED,)


@dataclass(frozen=True)
class LiveShop:
    """Builds streaming jobs that read from ``<inboxes>/<feed name>`` and write under ``root``."""

    shop: Shop
    inboxes: str
    root: str
    database: str = "live"
    files_per_batch: int | None = None

    def inbox(self, feed: Table) -> str:
        return f"{self.inboxes}/{feed.name}"

    def store(self, name: str) -> LoadStore:
        return LoadStore(self.shop.spark, f"{self.root}/{name}")

    def wire(self, job_names: Iterable[str]) -> dict[str, StreamJob]:
        """Build the named ``STREAM_JOBS`` against the current snapshot of the static tables."""
        return {name: STREAM_JOBS[name](self) for name in job_names}

    def stages(self, jobs: dict[str, StreamJob]) -> Stages:
        """Group the jobs' streams into stages. Jobs that read silver share one cleaning stream."""
        upstream, downstream = [], []
        for job in jobs.values():
            (downstream if job.follows_cleaning else upstream).extend(job.streams)
        if downstream and "cleaning" not in jobs:
            upstream += self.cleaning().streams
        return [upstream, downstream]

    def landing(self) -> StreamJob:
        path = f"{self.root}/bronze/{PURCHASE_FEED.name}"
        stream = landing.land_feed(self._arriving(PURCHASE_FEED), path)
        return StreamJob(
            [stream], lambda: landing.read_landed_messages(self.shop.spark, path)
        )

    def cleaning(self) -> StreamJob:
        shop, store = self.shop, self.store("silver")
        cleaning.seed(store, shop.raw_purchases())
        accounts = union_by_name([shop.raw_clients(), shop.read(CLIENT_FEED)])
        stream = cleaning.clean_feed(
            self._arriving(PURCHASE_FEED), store, accounts, shop.run_time
        )
        return StreamJob([stream], lambda: store.read(cleaning.FEED_PURCHASES))

    def daily_sales(self) -> StreamJob:
        shop, store = self.shop, self.store("daily_sales")
        accounts = rebuild_clients(
            shop.raw_clients(), shop.read(CLIENT_FEED), shop.run_time
        )
        countries = materialize_as_table(accounts.select("id_client", "pays"))
        streams = [
            sales.daily_sales(self._cleaned(), countries, store),
            sales.store_untimely_purchases(self._cleaned(), self.store("not_on_time")),
        ]
        return StreamJob(
            streams, lambda: store.read(sales.DAILY_SALES), follows_cleaning=True
        )

    def trending_products(self) -> StreamJob:
        store = self.store("trending_products")
        stream = sales.trending_products(self._cleaned(), store)
        return StreamJob(
            [stream], lambda: store.read(sales.TRENDING), follows_cleaning=True
        )

    def client_totals(self) -> StreamJob:
        database = ServingDatabase(
            self.shop.spark, self.database, f"{self.root}/serving"
        )
        return StreamJob(
            [clients.client_totals(self._cleaned(), database)],
            lambda: database.read(clients.CLIENT_TOTALS.name),
            follows_cleaning=True,
        )

    def baskets(self) -> StreamJob:
        store = self.store("baskets")
        return StreamJob(
            [
                clients.baskets(
                    sales.filter_on_time(self._cleaned()), store, SESSION_GAP_SECONDS
                )
            ],
            lambda: store.read(clients.BASKETS).withColumn(
                "revenue", as_double("revenue")
            ),
            follows_cleaning=True,
        )

    def first_week(self) -> StreamJob:
        store = self.store("first_week")
        sign_ups = self._arriving(CLIENT_FEED)
        return StreamJob(
            [
                clients.first_week(
                    sign_ups, self._cleaned(), self.shop.raw_clients(), store
                )
            ],
            lambda: store.read(clients.NEW_ACCOUNTS).withColumn(
                "revenue", as_double("revenue")
            ),
            follows_cleaning=True,
            feeds=(CLIENT_FEED, PURCHASE_FEED),
        )

    def kpis(self) -> StreamJob:
        shop = self.shop
        store = self.store("kpis")
        feeds = (CLIENT_FEED, PURCHASE_FEED)
        kpis.seed(store, shop.raw_clients(), shop.raw_purchases(), shop.run_time)
        stream = kpis.live_kpis(*map(self._arriving, feeds), store, shop.run_time)
        return StreamJob([stream], lambda: store.read(kpis.KPIS), feeds=feeds)

    def _arriving(self, feed: Table) -> DataFrame:
        return read_inbox(self.shop.spark, feed, self.inbox(feed), self.files_per_batch)

    def _cleaned(self) -> DataFrame:
        return self.store("silver").stream_appends(
            cleaning.FEED_PURCHASES, self.files_per_batch
        )


STREAM_JOBS = {
    "landing": LiveShop.landing,
    "cleaning": LiveShop.cleaning,
    "daily_sales": LiveShop.daily_sales,
    "trending_products": LiveShop.trending_products,
    "client_totals": LiveShop.client_totals,
    "baskets": LiveShop.baskets,
    "first_week": LiveShop.first_week,
    "kpis": LiveShop.kpis,
}
