"""Sessions as a Markov chain over activities, where each segment transitions to the next or exits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import clamp
from dwelltrace.operators.segments import linked_segments
from dwelltrace.plans.linear import solve_fixed_point
from dwelltrace.plans.ranking import select_top_n
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import salted_join


class ActivityChain:
    """A Markov chain estimated from events. The events are read once, on construction.

    Activities are free text, so their cardinality may be high; see `plans.linear`.
    """

    def __init__(self, events: DataFrame, block_size: int = 1_024) -> None:
        self._block_size = block_size
        transitions = materialize(
            linked_segments(events)
            .groupBy(
                F.col("activity_type").alias("node"),
                F.col("next_activity").alias("next"),
            )
            .agg(
                F.count("*").alias("moves"),
                F.count_if(F.col("previous_activity").isNull()).alias("entries"),
            )
        )
        self._nodes = materialize(
            transitions.groupBy("node").agg(
                F.sum("moves").alias("traffic"),
                F.sum("entries").alias("entries"),
                F.sum(F.nvl2("next", "moves", F.lit(0))).alias("onward"),
            )
        )
        self._links = salted_join(
            transitions.dropna().drop("entries"), self._nodes, ["node"]
        )

    def page_rank(self, damping: float = 0.85) -> DataFrame:
        """Return each activity's weighted PageRank `score` and its incoming and outgoing weights.

        Teleportation is uniform, including from dangling nodes. It therefore only scales the
        solution, which is normalized to sum to 1.
        """
        in_edges = self._links.select(
            F.lit(0).alias("system"),
            F.col("next").alias("node"),
            F.col("node").alias("neighbour"),
            (damping * F.col("moves") / F.col("onward")).alias("weight"),
            "moves",
        )
        equations = self._nodes.withColumns(
            {"system": F.lit(0), "constant": F.lit(1.0)}
        )
        raw_scores = self._solve(equations, in_edges)
        return (
            raw_scores.join(self._nodes, "node")
            .join(
                in_edges.groupBy("node").agg(F.sum("moves").alias("moves")),
                "node",
                "left",
            )
            .select(
                F.col("node").alias("activity_type"),
                (F.col("value") / raw_scores.agg(F.sum("value")).scalar()).alias(
                    "score"
                ),
                F.coalesce("moves", F.lit(0)).alias("in_weight"),
                F.col("onward").alias("out_weight"),
            )
        )

    def outlook(self, goal: str = "purchase") -> DataFrame:
        """Return each activity's probability of reaching `goal` and expected remaining segments."""
        is_prob_system = F.col("system") == 0
        is_steps_system = F.col("system") == 1
        is_goal = F.col("node") == goal
        continue_prob = F.col("onward") / F.col("traffic")
        equations = _replicate_per_system(self._nodes, 2).withColumn(
            "constant",
            F.when(is_prob_system, is_goal.cast("double")).otherwise(continue_prob),
        )
        solution = self._solve(
            equations,
            _replicate_per_system(self._shares(), 2).where(is_steps_system | ~is_goal),
        )
        probability = F.when(is_goal, 1.0).otherwise(
            clamp(_get_system_value(is_prob_system), 0.0, 1.0)
        )
        return (
            solution.groupBy("node")
            .agg(
                probability.alias("probability"),
                _get_system_value(is_steps_system).alias("expected_steps"),
            )
            .join(self._nodes, "node")
            .select(
                F.col("node").alias("activity_type"),
                F.col("traffic").alias("segment_count"),
                F.col("probability").alias(f"{goal}_probability"),
                "expected_steps",
            )
        )

    def removal_effects(self, goal: str = "purchase", count: int = 20) -> DataFrame:
        """Return a session's probability of reaching `goal` with and without each top activity."""
        is_goal = F.col("node") == goal
        removed_nodes = materialize(
            select_top_n(
                self._nodes.where(~is_goal),
                count,
                [-F.col("traffic"), "node"],
                "system",
            )
        )
        # System 0 is the full chain. System n drops the out-edges of the n-th most common activity.
        edges = _replicate_per_system(self._shares().where(~is_goal), count + 1).join(
            F.broadcast(removed_nodes), ["system", "node"], "left_anti"
        )
        equations = _replicate_per_system(self._nodes, count + 1)
        equations = equations.withColumn("constant", is_goal.cast("double"))
        probability = F.sum(F.col("value") * F.col("entries")) / F.sum("entries")
        probabilities = (
            self._solve(equations, edges)
            .join(self._nodes, "node")
            .groupBy("system")
            .agg(clamp(probability, 0.0, 1.0).alias("chance"))
        )
        baseline = (
            probabilities.where(F.col("system") == 0).agg(F.max("chance")).scalar()
        )
        return removed_nodes.join(probabilities, "system").select(
            F.col("node").alias("activity_type"),
            F.col("traffic").alias("segment_count"),
            baseline.alias("base_probability"),
            F.least("chance", baseline).alias("probability_without"),
        )

    def _shares(self) -> DataFrame:
        """Return the transition probabilities; a node's exit probability is 1 minus their sum."""
        probability = F.col("moves") / F.col("traffic")
        return self._links.select(
            "node", F.col("next").alias("neighbour"), probability.alias("weight")
        )

    def _solve(self, equations: DataFrame, edges: DataFrame) -> DataFrame:
        return solve_fixed_point(equations, edges, self._block_size)


def _replicate_per_system(df: DataFrame, num_systems: int) -> DataFrame:
    return df.withColumn(
        "system", F.explode(F.sequence(F.lit(0), F.lit(num_systems - 1)))
    )


def _get_system_value(system_filter: Column) -> Column:
    return F.max(F.when(system_filter, F.col("value")))
