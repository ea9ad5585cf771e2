"""Connected components of links between whole-number ids.

Alternates two star steps until nothing changes. The *large star* ties every larger
neighbour of an id to the smallest id around it, the *small star* ties an id and its
smaller neighbours to the smallest of them. Every component ends as one star around
its smallest id, after a number of steps that grows with the logarithm of its size,
so a chain of any length is joined. Only minima are gathered per id, and joins on an
id with very many links can be split, so no task has to hold all links of an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake import session

#: Links that one task takes; small tables then need few tasks in every step.
LINKS_PER_TASK = 250_000


def _tied(links: DataFrame) -> DataFrame:
    """Links as distinct (larger, smaller) pairs of different ids."""
    return links.where("larger <> smaller").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.selectExpr("larger AS id", "smaller AS other").union(links.selectExpr("smaller", "larger"))
    least = both.groupBy("id").agg(F.min("other").alias("least"))
    upward = both.where("other > id")
    return upward.join(least, "id").select(F.col("other").alias("larger"), F.least("id", "least").alias("smaller"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("larger").agg(F.min("smaller").alias("least"))
    tied = links.join(least, "larger").selectExpr("smaller AS larger", "least AS smaller")
    return tied.union(least.selectExpr("larger", "least"))


def connected_components(links: DataFrame, first: str = "src", second: str = "dst") -> DataFrame:
    """(node, component) of every id that has a link; component is the smallest id reachable.

    Links count in both directions; repeated links, links of an id with itself and
    links to NULL change nothing.
    """
    session.ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col(first), F.col(second)
    present = links.where(a.isNotNull() & b.isNotNull())
    stars = _tied(present.select(F.greatest(a, b).alias("larger"), F.least(a, b).alias("smaller"))).checkpoint()
    state, tasks = None, 1 + stars.count() // LINKS_PER_TASK
    while True:
        stars = _tied(_small_star(_large_star(stars))).coalesce(tasks).checkpoint()
        mark = F.sum(F.xxhash64("larger", "smaller").cast("decimal(20,0)"))
        now = stars.agg(F.count(F.lit(1)), mark).first()
        if now == state:
            break
        state = now
    members = stars.select(F.col("larger").alias("node"), F.col("smaller").alias("component"))
    return members.union(stars.selectExpr("smaller", "smaller").distinct())
