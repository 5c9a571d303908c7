"""Weighted PageRank with a guaranteed error bound for every node."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topcut.operators.fixed_point import solve
from topcut.operators.shards import Shards
from topcut.sources.scratch import materialize

# Number of score propagation steps between materializations.
STEPS_PER_ITERATION = 4

# A node's edges share a shard, but high-degree nodes are salted into buckets of about this size.
LINKS_PER_HAND = 10_000


def _propagate_in_shard(links: pa.Table, held: pa.Table) -> pa.Table:
    """Sum each node's incoming contributions in a shard. Scores not in ``held`` default to 1."""
    source_indices = pc.index_in(links["node"], value_set=held["node"].combine_chunks())
    contributions = pc.multiply(
        links["share"], held["target"].take(source_indices).fill_null(1.0)
    )
    messages = pa.table({"node": links["successor"], "passed": contributions})
    return messages.group_by("node", use_threads=False).aggregate([("passed", "sum")])


def _propagate_scores(guess: DataFrame, links: Shards) -> DataFrame:
    scores = guess.selectExpr("node", "value AS target")
    schema = f"node {guess.schema['node'].dataType.simpleString()}, passed_sum double"
    for _ in range(STEPS_PER_ITERATION):
        contributions = links.ask(links.to_nodes(scores), _propagate_in_shard, schema)
        scores = contributions.groupBy("node").agg(
            F.expr("1 + sum(passed_sum) AS target")
        )
    return guess.join(scores, "node", "left").fillna({"target": 1.0})


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute (node, weight_in, weight_out, score) rows from (origin, destination, weight) edges.

    Each node has a base score of 1 and propagates its damped score. Normalising the result to
    sum to 1 is equivalent to redistributing the scores of dangling nodes over all nodes. If no
    unnormalised score would change by more than e, each has a relative error of at most e.
    """
    edges = materialize(edges.toDF("node", "successor", "weight"))
    outgoing = edges.selectExpr(
        "node", "0 AS weight_in", "weight AS weight_out", "1 AS links"
    )
    nodes = materialize(
        outgoing.union(edges.selectExpr("successor", "weight", "0", "0"))
        .groupBy("node")
        .agg(
            *(F.sum(name).alias(name) for name in ("weight_in", "weight_out", "links"))
        )
    )
    damped_weight = (damping * F.col("weight") / F.col("weight_out")).alias("share")
    salt = F.pmod(
        F.xxhash64("successor"), F.ceil(F.col("links") / LINKS_PER_HAND)
    ).alias("hand")
    links = edges.join(nodes.hint("shuffle_hash"), "node").select(
        "node", "successor", damped_weight, salt
    )

    with Shards(materialize(links), ["node", "hand"], "node") as shards:
        raw_scores = solve(
            nodes.drop("links").withColumn("value", F.lit(1.0)),
            partial(_propagate_scores, links=shards),
            converged=F.max(F.abs("gap")) <= tolerance / (2 + tolerance),
        )
    score = F.col("value") / raw_scores.agg(F.sum("value")).scalar()
    return raw_scores.select("node", "weight_in", "weight_out", score.alias("score"))
