"""Estimate college and program effects on final cut-offs with ridge regression.

The log of a final cut-off is modelled as the global mean plus a college effect plus a program
effect, with an L2 penalty on the effects. Given the program effects, each college effect is a
regularized mean, so the college terms, whose number grows with the data, can be eliminated.
This leaves a linear system with one equation per program.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.joins import lookup_join
from rankcast.schemas import DOUBLE, INT, OFFERING_NAME_COLUMNS, STRING, schema
from rankcast.sources.scratch import materialize
from rankcast.sources.tables import create_local_df

COLLEGE, PROGRAM = OFFERING_NAME_COLUMNS

# Use the direct solver for up to this many programs, where the matrix takes at most 32 MB.
MAX_DIRECT_PROGRAMS = 2_000

_RIDGE_PENALTY = 1.0
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 500


def fit_college_and_program_effects(
    final_cutoffs: DataFrame, max_direct_programs: int = MAX_DIRECT_PROGRAMS
) -> DataFrame:
    """Return the multiplicative effect (``factor``) of each college and program on cut-offs."""
    log_cutoff = F.log("final_cutoff")
    offering_totals = materialize(
        final_cutoffs.groupBy(*OFFERING_NAME_COLUMNS).agg(
            F.count("*").alias("n"), F.sum(log_cutoff).alias("total")
        )
    )
    global_mean, program_count = offering_totals.agg(
        F.sum("total") / F.sum("n"), F.count_distinct(PROGRAM)
    ).first()
    offerings = offering_totals.withColumn(
        "total", F.col("total") - F.col("n") * global_mean
    )

    solve = (
        _solve_directly if program_count <= max_direct_programs else _solve_iteratively
    )
    with_program_effects = lookup_join(offerings, solve(offerings), [PROGRAM])

    def summarize_effects(kind: str, name_column: str, effect: Column) -> DataFrame:
        return with_program_effects.groupBy(
            F.lit(kind).alias("kind"), F.col(name_column).alias("name")
        ).agg(F.sum("n").alias("observations"), F.exp(effect).alias("factor"))

    college_effect = _regularized_mean(F.col("total") - F.col("n") * F.col("effect"))
    college_factors = summarize_effects("college", COLLEGE, college_effect)
    return college_factors.unionByName(
        summarize_effects("program", PROGRAM, F.max("effect"))
    )


def _regularized_mean(total: Column) -> Column:
    """Return an aggregate expression for the ridge-regularized mean, given the sums in ``total``."""
    return F.sum(total) / (F.sum("n") + _RIDGE_PENALTY)


def _solve_directly(offerings: DataFrame) -> DataFrame:
    """Accumulate a partial linear system per partition, then solve their sum on the driver."""
    programs = sorted(
        name for (name,) in offerings.select(PROGRAM).distinct().collect()
    )
    size = len(programs)
    penalty = _RIDGE_PENALTY
    spark = offerings.sparkSession

    def build_partial_system(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Augmented matrix: the last column is the right-hand side.
        system = np.zeros((size, size + 1))
        for batch in batches:
            for college_offerings in batch["offered"]:
                index, n, total = (
                    field.to_numpy() for field in college_offerings.values.flatten()
                )
                weights = n / (n.sum() + penalty)
                system[index, index] += n
                system[np.ix_(index, index)] -= np.outer(weights, n)
                system[index, size] += total - weights * total.sum()
        nonzero_indices = np.flatnonzero(system)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": system.flat[nonzero_indices]}
        )

    program_indices = create_local_df(
        spark, enumerate(programs), schema(index=INT, **{PROGRAM: STRING})
    )
    entries = (
        offerings.join(F.broadcast(program_indices), PROGRAM)
        .groupBy(COLLEGE)
        .agg(F.collect_list(F.struct("index", "n", "total")).alias("offered"))
        .select("offered")
        .mapInArrow(build_partial_system, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    system = np.eye(size, size + 1) * penalty
    system.flat[entries["cell"].to_numpy()] += entries["value"].to_numpy()
    effects = np.linalg.solve(system[:, :size], system[:, size]).tolist()
    program_effects = zip(programs, effects, strict=True)
    return create_local_df(
        spark, program_effects, schema(**{PROGRAM: STRING}, effect=DOUBLE)
    )


def _solve_iteratively(offerings: DataFrame) -> DataFrame:
    """Solve by preconditioned conjugate gradients, storing vectors as per-program columns."""

    def partial_out_colleges(
        df: DataFrame, total: Column, output_column: str
    ) -> DataFrame:
        """Return the per-program residual of ``total`` after removing college effects."""
        college_effects = df.groupBy(COLLEGE).agg(
            _regularized_mean(total).alias("explained")
        )
        residual_sum = F.sum(total - F.col("n") * F.col("explained")).alias(
            output_column
        )
        return (
            lookup_join(df, college_effects, [COLLEGE])
            .groupBy(PROGRAM)
            .agg(residual_sum)
        )

    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioned_residual = residual / F.col("weight")
    preconditioner = offerings.groupBy(PROGRAM).agg(
        (F.sum("n") + _RIDGE_PENALTY).alias("weight")
    )
    state = materialize(
        partial_out_colleges(offerings, F.col("total"), "residual")
        .join(preconditioner, PROGRAM)
        .withColumns({"effect": F.lit(0.0), "direction": F.lit(0.0)})
    )
    previous_squared_norm = 1.0
    for _ in range(_MAX_ITERATIONS):
        squared_norm, max_residual = state.agg(
            F.sum(residual * preconditioned_residual),
            F.max(F.abs(preconditioned_residual)),
        ).first()
        if max_residual <= _TOLERANCE:
            return state.select(PROGRAM, "effect")
        state = state.withColumn(
            "direction",
            preconditioned_residual
            + direction * (squared_norm / previous_squared_norm),
        )
        with_direction = lookup_join(
            offerings, state.select(PROGRAM, direction), [PROGRAM]
        )
        state = materialize(
            state.drop("image")
            .join(
                partial_out_colleges(with_direction, F.col("n") * direction, "image"),
                PROGRAM,
            )
            .withColumn("image", matvec + direction * _RIDGE_PENALTY)
        )
        step_size = squared_norm / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": F.col("effect") + direction * step_size,
                "residual": residual - matvec * step_size,
            }
        )
        previous_squared_norm = squared_norm
    raise RuntimeError(f"the effects did not converge in {_MAX_ITERATIONS} iterations")
