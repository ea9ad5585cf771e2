"""Bronze and silver layers over a folder of landed feed tables.

The folder holds one Parquet table per feed: ``driver_feed``, ``order_feed``,
``status_feed`` (parsed events), ``status_lines`` (raw event lines) and
``landing_files`` (the landing-zone listing). Each feed row is one JSON
record as parsed from its landing file.

Bronze and silver here are lazy DataFrames: a report over silver compiles to
one plan, scan -> projection -> aggregate, with the report's filters and
column needs pushed into the Parquet scan. Writing the layers is the job of
:mod:`dispatchlake.plans.refresh`.

The clock. ``now`` (silver) and the load time (bronze) default to the feeds'
*as-of time*, the latest ``arrived_at`` of the landing listing, so reports are
reproducible from the data alone. Pass explicit times to override.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake import session
from dispatchlake.functions import clock
from dispatchlake.operators import gold, history, silver
from dispatchlake.sources import feeds, status_lines

FEED_TABLES = ("driver_feed", "order_feed", "status_feed", "status_lines", "landing_files")


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed feed table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def as_of(spark: SparkSession, folder: str) -> Column:
    """Latest landing time of any file, as a scalar subquery evaluated once."""
    return read_feed(spark, folder, "landing_files").agg(F.max("arrived_at")).scalar()


@dataclass
class Layers:
    """Lazy bronze and silver DataFrames of one feed folder."""

    spark: SparkSession
    folder: str
    now: clock.TimeLike = None
    load_time: clock.TimeLike = None
    chosen: Callable[[DataFrame], DataFrame] | None = None
    _cache: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        session.configure(self.spark)
        session.ensure_checkpoint_dir(self.spark)
        if self.now is None or self.load_time is None:
            default = as_of(self.spark, self.folder)
            self.now = default if self.now is None else self.now
            self.load_time = default if self.load_time is None else self.load_time

    def feed(self, name: str) -> DataFrame:
        rows = read_feed(self.spark, self.folder, name)
        return rows if self.chosen is None or name == "landing_files" else self.chosen(rows)

    def of_files(self, files: DataFrame, within: bool = True) -> Layers:
        """The same layers over the rows of some landing files (``file_path``), or of all others."""
        listed = files.select(F.col("file_path").alias("source_file"))
        how = "left_semi" if within else "left_anti"
        return replace(self, chosen=lambda rows: rows.join(listed, "source_file", how), _cache={})

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def bronze_drivers(self) -> DataFrame:
        return self._memo(
            "bd", lambda: feeds.bronze_drivers(self.feed("driver_feed"), self.load_time)
        )

    @property
    def bronze_orders(self) -> DataFrame:
        return self._memo(
            "bo", lambda: feeds.bronze_orders(self.feed("order_feed"), self.load_time)
        )

    @property
    def status_events(self) -> DataFrame:
        """Flattened parsed events plus the events of the good raw lines."""

        def build():
            parsed = feeds.flat_status(self.feed("status_feed"))
            raw = status_lines.good_events(self.feed("status_lines")).select(*parsed.columns)
            return parsed.unionByName(raw)

        return self._memo("se", build)

    @property
    def bronze_status(self) -> DataFrame:
        return self._memo(
            "bs", lambda: feeds.bronze_status(self.status_events, self.load_time)
        )

    @property
    def status_by_file(self) -> DataFrame:
        """Silver status events with the landing file each came from."""

        def build():
            parsed = feeds.flat_status(self.feed("status_feed"), keep_file=True)
            raw = status_lines.good_events(self.feed("status_lines")).select(*parsed.columns)
            return silver.silver_status(parsed.unionByName(raw), self.now, keep=("source_file",))

        return self._memo("sf", build)

    @property
    def driver_history(self) -> DataFrame:
        return self._memo("dh", lambda: history.driver_history(self.feed("driver_feed"), self.feed("landing_files"), self.now))

    @property
    def emitted_orders(self) -> DataFrame:
        """Silver orders with resolved couriers that kept the time of their emission."""
        return self._memo(
            "eo", lambda: silver.silver_orders(self.bronze_orders, self.now, self.bronze_drivers, keep=("dt_current_timestamp",))
        )

    @property
    def gold_orders(self) -> DataFrame:
        return self._memo("go", lambda: gold.gold_orders(self.emitted_orders, self.silver_status))

    @property
    def silver_drivers(self) -> DataFrame:
        return self._memo("sd", lambda: silver.silver_drivers(self.bronze_drivers, self.now))

    @property
    def silver_orders(self) -> DataFrame:
        return self._memo("so", lambda: silver.silver_orders(self.bronze_orders, self.now))

    @property
    def silver_orders_resolved(self) -> DataFrame:
        return self._memo(
            "sor",
            lambda: silver.silver_orders(self.bronze_orders, self.now, drivers=self.bronze_drivers),
        )

    @property
    def silver_status(self) -> DataFrame:
        return self._memo("ss", lambda: silver.silver_status(self.bronze_status, self.now))


def layers(
    spark: SparkSession, folder: str, now: clock.TimeLike = None, load_time: clock.TimeLike = None
) -> Layers:
    return Layers(spark, folder, now, load_time)
