"""Compute host trust and distrust scores with personalised PageRank, using only DataFrame functions.

Trust propagates forwards from trusted seeds to the hosts they link to. Distrust propagates backwards from blocked
seeds, so a host is penalised for its outbound links but not for its inbound links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.frames import join_by_lookup_size, materialize
from deskmill.session import cached

_HOST_KEYS = ["trusted", "host"]
_PARTITION_KEYS = ["host", "trusted", "part"]


@dataclass(frozen=True)
class HostGraph:
    """Link graph, partitioned once so that each iteration shuffles only the propagated mass.

    ``ways`` holds each edge forwards (``trusted``) and reversed, partitioned and sorted by host and the salt ``part``.
    ``fans`` holds each host's salt count (``parts``) and the fraction of its mass (``share``) sent to each neighbour.
    """

    ways: DataFrame
    fans: DataFrame

    @classmethod
    def of(cls, links: DataFrame, damping: float, part_size: int) -> HostGraph:
        """Build the graph from ``links``, salting hosts with more than ``part_size`` neighbours to limit skew."""
        edges = (
            links.filter(F.col("source") != F.col("target"))
            .select("source", "target")
            .distinct()
        )
        directions = (
            F.struct(
                F.lit(trusted).alias("trusted"),
                F.col(host).alias("host"),
                F.col(neighbour).alias("neighbour"),
            )
            for trusted, host, neighbour in (
                (True, "source", "target"),
                (False, "target", "source"),
            )
        )
        adjacency = materialize(edges.select(F.inline(F.array(*directions))))
        degree = F.count("*")
        edge_weight = (damping / degree).alias("share")
        num_salts = F.ceil(degree / part_size).alias("parts")
        host_stats = materialize(
            adjacency.groupBy(*_HOST_KEYS).agg(edge_weight, num_salts)
        )
        hubs = host_stats.filter(F.col("parts") > 1).drop("share")
        salt = F.pmod(F.xxhash64("neighbour"), F.coalesce("parts", F.lit(1))).alias(
            "part"
        )
        salted = join_by_lookup_size(adjacency, hubs, hubs.count(), _HOST_KEYS).select(
            *_HOST_KEYS, salt, "neighbour"
        )
        num_partitions = int(
            links.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(
            salted.repartition(num_partitions, *_PARTITION_KEYS).sortWithinPartitions(
                *_PARTITION_KEYS
            ),
            host_stats,
        )

    def pass_on(self, frontier: DataFrame) -> DataFrame:
        """Propagate ``mass`` one hop from the hosts in ``frontier`` and return the total each neighbour receives."""
        salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        outgoing = frontier.join(self.fans, _HOST_KEYS).select(
            *_HOST_KEYS, salts, "mass", "share"
        )
        incoming = self.ways.join(outgoing, _PARTITION_KEYS).groupBy(
            "trusted", F.col("neighbour").alias("host")
        )
        return incoming.agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    part_size: int = 10_000,
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for every host reached from a seed.

    ``links`` has ``source`` and ``target`` hosts; duplicates, nulls and self-links are dropped. ``seeds`` has ``host``
    and a ``trusted`` flag. Each host's links are salted into groups of about ``part_size``. Links are cached between
    iterations, and partitions lost with an executor are recomputed from shared storage.

    Each seed starts with mass 1. In each iteration, a host multiplies the mass it just received by ``damping`` and
    splits it evenly among its neighbours. A host's score is its accumulated mass. This equals its PageRank up to a
    constant factor, on a scale that doesn't shrink as seeds are added. Iteration stops once the residual mass, summed
    over all hosts, is below ``tolerance`` in each direction. Every score is therefore underestimated by less than
    ``tolerance`` for any number of seeds, and the iteration count is logarithmic in the number of linked seeds.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must be from 0 to below 1, and the tolerance positive."
        )
    graph = HostGraph.of(links, damping, part_size)
    frontier = materialize(
        seeds.select(*_HOST_KEYS).dropna().distinct().withColumn("mass", F.lit(1.0))
    )
    # Mass is counted at every host it reaches, so one unit can still add damping + damping^2 + ... to the scores.
    contributions = frontier
    residual_factor = damping / (1 - damping)
    with cached(graph.ways) as edges:
        # Populate the cache first: Spark only knows the partitioning of cached data after computing it.
        should_continue = edges.count() > 0
        while should_continue:
            frontier = materialize(graph.pass_on(frontier))
            contributions = contributions.unionByName(frontier)
            should_continue = any(
                mass * residual_factor >= tolerance
                for mass in _sum_mass_by_direction(frontier).values()
            )
    conditions = {"trust": F.col("trusted"), "distrust": ~F.col("trusted")}
    scores = (
        F.sum(F.when(condition, F.col("mass")).otherwise(0.0)).alias(name)
        for name, condition in conditions.items()
    )
    return contributions.groupBy("host").agg(*scores)


def _sum_mass_by_direction(frontier: DataFrame) -> dict[bool, float]:
    return dict(frontier.groupBy("trusted").sum("mass").collect())
