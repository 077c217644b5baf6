"""Solve sparse linear systems, such as those from Markov chains, with preconditioned GMRES.

The unknowns are partitioned into blocks of bounded size, with the highest-traffic nodes in the
first. A *pass* is one block Jacobi iteration: each block is solved exactly in one task, given the
values in the other blocks. That converges, but slowly when random walks are long, so GMRES (Saad
and Schultz, 1986) combines the results of successive passes to minimize the residual. All vectors
stay distributed; only their inner products are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.plans.ranking import select_top_n
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import Lookup, salted_join

_VARIABLE_KEY = ["system", "node"]
_BLOCK_KEY = ["system", "block"]
_PASSES_PER_RESTART = 40


def solve_fixed_point(
    equations: DataFrame,
    edges: DataFrame,
    block_size: int = 1_024,
    tolerance: float = 1e-13,
    max_passes: float = math.inf,
) -> DataFrame:
    """Solve `value[node] = constant[node] + sum(weight * value[neighbour])` for a few systems.

    Args:
        equations: One row per `system` (an integer id) and `node`, with its `constant` and its
            `traffic`, which ranks the node for block assignment.
        edges: One row per `system`, `node` and `neighbour`, with a positive `weight`. Both
            endpoints must have an equation, and fixed-point iteration must converge.
        block_size: Approximate number of unknowns that one task solves at once.
        tolerance: Convergence threshold for the residual norm, relative to the solution norm.
        max_passes: Maximum number of passes before raising `ArithmeticError`.

    Returns:
        The `value` of each `system` and `node`; exactly 0 if no nonzero constant is reachable.
    """
    system = _BlockSystem(
        materialize(equations), materialize(edges), block_size, max_passes
    )
    values = system.first_guess()
    if system.is_decoupled:
        return values
    solvers: dict[int, _GmresState] = {}
    while True:
        state = system.passed(values, with_constants=True)
        state = state.withColumn("residual", F.col("result") - F.col("value"))
        norms = (
            state.groupBy("system")
            .agg(_l2_norm("residual"), _l2_norm("result"))
            .collect()
        )
        for system_id, residual_norm, result_norm in norms:
            solvers[system_id] = _GmresState(
                residual_norm, tolerance * result_norm, solvers.get(system_id)
            )
        if all(solver.has_converged for solver in solvers.values()):
            return state.select(*_VARIABLE_KEY, F.col("result").alias("value"))
        values = _run_gmres_cycle(system, state, solvers)


class _BlockSystem:
    """Equations and edges partitioned into blocks for block Jacobi iteration."""

    def __init__(
        self, equations: DataFrame, edges: DataFrame, block_size: int, max_passes: float
    ) -> None:
        node_blocks = Lookup(_assign_blocks(equations, block_size), "node")
        neighbour_blocks = Lookup(
            node_blocks.rows.toDF("neighbour", "other_block"), "neighbour"
        )
        edges = materialize(neighbour_blocks.attach(node_blocks.attach(edges)))
        self._equations = materialize(node_blocks.attach(equations))
        self._inner = edges.where(F.col("block") == F.col("other_block"))
        self._outer = edges.where(F.col("block") != F.col("other_block"))
        self._passes_left = max_passes
        self.is_decoupled = self._outer.count() == 0

    def first_guess(self) -> DataFrame:
        """Solve each block with all others set to 0, which is exact if the blocks are decoupled."""
        return materialize(_solve_blocks(self._equations, self._inner))

    def passed(self, df: DataFrame, with_constants: bool = False) -> DataFrame:
        """Run one block Jacobi pass on the `value` column of `df` and add the output as `result`."""
        self._passes_left -= 1
        if self._passes_left < 0:
            raise ArithmeticError("no convergence within max_passes")
        values = df.select("system", F.col("node").alias("neighbour"), "value")
        inflow = (
            salted_join(self._outer, values, ["system", "neighbour"])
            .groupBy(*_VARIABLE_KEY)
            .agg(F.sum(F.col("weight") * F.col("value")).alias("inflow"))
        )
        constant = F.coalesce("inflow", F.lit(0.0)) + (
            F.col("constant") if with_constants else 0
        )
        equations = self._equations.join(inflow, _VARIABLE_KEY, "left").withColumn(
            "constant", constant
        )
        results = _solve_blocks(equations, self._inner).withColumnRenamed(
            "value", "result"
        )
        return materialize(df.join(results, _VARIABLE_KEY), columnar=True)


class _GmresState:
    """GMRES state for one system: the Hessenberg matrix of a pass in the Krylov basis.

    `has_converged` is true if the residual norm is within `threshold`. It is also true if the
    previous cycle (`before`) predicted convergence but did not even halve the residual, which means
    that only rounding error remains.
    """

    def __init__(
        self, residual_norm: float, threshold: float, before: _GmresState | None
    ) -> None:
        self.has_converged = residual_norm <= threshold or bool(
            before and before._leaves_rounding(residual_norm)
        )
        self._best = min(residual_norm, before._best) if before else residual_norm
        self._start = residual_norm
        self._target = threshold / 4
        self._passes = np.zeros((1, 0))
        self._weights = np.zeros(0)
        self._residual = residual_norm
        self.scale = 0.0 if self.has_converged else 1 / residual_norm

    def extend(self, inner_products: list[float], remainder_norm: float) -> None:
        """Record an Arnoldi step from the last result's basis projections and remainder norm.

        `scale` then normalizes the remainder into the next basis vector, or is 0 if none is needed.
        """
        if not self.scale:
            return
        self._passes = np.pad(self._passes, (0, 1))
        self._passes[:, -1] = [*inner_products, remainder_norm]
        matrix = np.eye(*self._passes.shape) - self._passes
        rhs = self._start * np.eye(len(matrix))[0]
        self._weights = np.linalg.lstsq(matrix, rhs, rcond=None)[0]
        self._residual = np.linalg.norm(matrix @ self._weights - rhs)
        self.scale = (
            1 / remainder_norm
            if remainder_norm and self._residual > self._target
            else 0.0
        )

    def weights(self) -> list[float]:
        """Return the coefficient of each basis vector in the solution update.

        Restarted GMRES can stagnate, whereas block Jacobi cannot. Unless GMRES halves the best
        residual so far, fall back to the update from the same number of block Jacobi passes.
        """
        if self._residual <= self._best / 2:
            return self._weights.tolist()
        basis_size = len(self._weights)
        powers = (
            np.linalg.matrix_power(self._passes[:basis_size], k)[:, 0]
            for k in range(basis_size)
        )
        return (self._start * sum(powers, np.zeros(basis_size))).tolist()

    def _leaves_rounding(self, residual_norm: float) -> bool:
        predicted_convergence = self._residual <= min(self._target, self._best / 2)
        return self.has_converged or (
            predicted_convergence and residual_norm > self._start / 2
        )


def _run_gmres_cycle(
    system: _BlockSystem, state: DataFrame, solvers: dict[int, _GmresState]
) -> DataFrame:
    """Build an orthonormal Krylov `basis` from the residual and update the solution in its span."""
    empty_basis = F.array().cast("array<double>").alias("basis")
    state = state.select(
        *_VARIABLE_KEY, F.col("value").alias("guess"), "residual", empty_basis
    )
    for basis_size in range(1, _PASSES_PER_RESTART + 1):
        if not any(solver.scale for solver in solvers.values()):
            break
        scale = _lookup_by_system(
            {system_id: [solver.scale] for system_id, solver in solvers.items()}
        )[0]
        state = state.withColumn("value", F.col("residual") * scale).drop("result")
        state = system.passed(
            state.withColumn("basis", F.array_append("basis", F.col("value")))
        )

        projections = F.array(
            *(F.sum(F.col("result") * F.col("basis")[k]) for k in range(basis_size))
        )
        inner_products = dict(state.groupBy("system").agg(projections).collect())
        state = state.withColumn(
            "residual", F.col("result") - _linear_combination(inner_products)
        )
        for system_id, remainder_norm in (
            state.groupBy("system").agg(_l2_norm("residual")).collect()
        ):
            solvers[system_id].extend(inner_products[system_id], remainder_norm)
    weights = {system_id: solver.weights() for system_id, solver in solvers.items()}
    return state.select(
        *_VARIABLE_KEY, (F.col("guess") + _linear_combination(weights)).alias("value")
    )


def _l2_norm(col_name: str) -> Column:
    return F.sqrt(F.sum(F.col(col_name) * F.col(col_name)))


def _lookup_by_system(values_by_system: Mapping[int, list[float]]) -> Column:
    literals = {
        key: ", ".join(f"{value:.17e}D" for value in values)
        for key, values in values_by_system.items()
    }
    entries = ", ".join(
        f"{key}, array({elements})" for key, elements in literals.items()
    )
    return F.expr(f"map({entries})").cast("map<int, array<double>>")[F.col("system")]


def _linear_combination(weights: Mapping[int, list[float]]) -> Column:
    terms = F.zip_with(
        "basis", _lookup_by_system(weights), lambda vector, weight: vector * weight
    )
    return F.aggregate(F.array_compact(terms), F.lit(0.0), lambda acc, term: acc + term)


def _assign_blocks(equations: DataFrame, block_size: int) -> DataFrame:
    nodes = equations.groupBy("node").agg(F.max("traffic").alias("traffic"))
    top_nodes = select_top_n(nodes, block_size, [-F.col("traffic"), "node"]).select(
        "node", "rank_no"
    )
    num_hash_blocks = max(math.ceil(nodes.count() / block_size) - 1, 1)
    hash_block = 1 + F.pmod(F.xxhash64("node"), F.lit(num_hash_blocks))
    return nodes.join(top_nodes, "node", "left").select(
        "node",
        F.when(F.col("rank_no").isNull(), hash_block).otherwise(0).alias("block"),
    )


def _solve_blocks(equations: DataFrame, edges: DataFrame) -> DataFrame:
    def solve_block(block: pa.Table, block_edges: pa.Table) -> pa.Table:
        block = block.sort_by(
            "node"
        )  # Keep floating-point rounding consistent across passes.
        nodes = block["node"].combine_chunks()
        constants = block["constant"].to_numpy()
        row_indices, col_indices = (
            pc.index_in(block_edges[axis], nodes) for axis in ("row", "column")
        )
        weights = np.zeros((len(nodes), len(nodes)))
        weights[row_indices.to_numpy(), col_indices.to_numpy()] = block_edges[
            "weight"
        ].to_numpy()

        reaches_constant = frontier = constants != 0
        while frontier.any():
            frontier = weights[:, frontier].any(axis=1) & ~reaches_constant
            reaches_constant = reaches_constant | frontier
        matrix = (
            np.eye(reaches_constant.sum())
            - weights[np.ix_(reaches_constant, reaches_constant)]
        )
        values = np.zeros(len(nodes))
        values[reaches_constant] = np.linalg.solve(matrix, constants[reaches_constant])
        return pa.table({"system": block["system"], "node": nodes, "value": values})

    schema = equations.select(
        *_VARIABLE_KEY, F.lit(0.0).alias("value")
    ).schema.toNullable()
    matrix_entries = edges.select(*_BLOCK_KEY, "node", "neighbour", "weight")
    return (
        equations.select(*_BLOCK_KEY, "node", "constant")
        .groupBy(*_BLOCK_KEY)
        .cogroup(
            matrix_entries.toDF(*_BLOCK_KEY, "row", "column", "weight").groupBy(
                *_BLOCK_KEY
            )
        )
        .applyInArrow(solve_block, schema)
    )
