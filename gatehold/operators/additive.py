"""Ridge regression on categorical factors: a prediction is the global mean plus one effect per factor.

The sufficient statistics are the co-occurrence counts of level pairs and the target sums per level. A single
aggregation computes both for any number of targets. The result scales with factor cardinality rather than row
count, so it is collected after a size check and the normal equations are solved by conjugate gradients.
"""

from collections.abc import Sequence
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehold.functions.measures import named, sum_columns
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import checkpoint_with_metrics

OVERALL = "overall"
MAX_LEVEL_PAIRS = 10_000_000
MAX_STEPS = 10_000

# Maximum error in any effect, for the final fit and for trial fits during penalty tuning respectively.
_TOLERANCE = 1e-7
_TRIAL_TOLERANCE = 1e-3


def _level(factor: str) -> str:
    return f"coalesce(string({factor}), '')"


def _aggregate_level_pairs(
    rows: DataFrame, factors: Sequence[str], targets: Sequence[str], validation: str
) -> pd.DataFrame:
    """Collect row counts and target sums per level pair ``a``, ``b`` (``factor=value``), including self-pairs."""
    label_exprs = [
        f"concat('{factor}=', {_level(factor)}) AS {factor}" for factor in factors
    ]
    pair_exprs = [f"{a}, {b}" for a, b in combinations_with_replacement(factors, 2)]
    pairs, metrics = checkpoint_with_metrics(
        rows.groupBy(*factors, *named(validates=validation))
        .agg(
            *named(
                n="count(*)", **{target: f"sum(double({target}))" for target in targets}
            )
        )
        .selectExpr(*label_exprs, "validates", "n", *targets)
        .selectExpr(
            f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (a, b)",
            "validates",
            "n",
            *targets,
        )
        .groupBy("a", "b", "validates")
        .agg(*sum_columns("n", *targets)),
        n_pairs="count(*)",
    )
    if metrics["n_pairs"] > MAX_LEVEL_PAIRS:
        raise ValueError(
            f"the factors have {metrics['n_pairs']} pairs of levels; at most {MAX_LEVEL_PAIRS} can be fitted"
        )
    return (
        pairs.toArrow()
        .sort_by([(name, "ascending") for name in ("a", "b", "validates")])
        .to_pandas()
    )


class _NormalEquations:
    """Normal equations for a dataset: the Gram matrix of co-occurrence counts, and per-level counts and target sums."""

    def __init__(self, pairs: pd.DataFrame, levels: pd.Index, targets: Sequence[str]):
        a = levels.get_indexer(pairs["a"])
        b = levels.get_indexer(pairs["b"])
        n = pairs["n"].to_numpy(float)
        self._rows, self._columns, self._n = (
            np.append(x, y[a != b]) for x, y in ((a, b), (b, a), (n, n))
        )
        totals = (
            pairs[a == b]
            .groupby("a")[["n", *targets]]
            .sum()
            .reindex(levels, fill_value=0)
        )
        self.counts = totals[["n"]].to_numpy()
        self._sums = totals[list(targets)].to_numpy(float)
        self.means = self._sums.sum(axis=0) / max(self.counts.sum(), 1)

    def _times(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self._rows, self._n * v[self._columns], len(v))
                for v in vectors.T
            ]
        )

    def solve(self, penalties: np.ndarray, tolerance: float) -> np.ndarray:
        """Solve for the effects on each target, given a column vector of per-level penalties."""
        residual = self._sums - self.counts * self.means
        solution = np.zeros_like(residual)
        direction = np.zeros_like(residual)
        prev_rho = 1.0
        tiny = np.finfo(float).tiny
        for _ in range(MAX_STEPS):
            # Every eigenvalue is at least the minimum penalty, so residual norm / minimum penalty bounds the error.
            if (
                np.linalg.norm(residual, axis=0).max()
                <= penalties.min(initial=np.inf) * tolerance
            ):
                return solution
            preconditioned = residual / (self.counts + penalties)
            rho = (residual * preconditioned).sum(axis=0)
            direction = preconditioned + rho / (prev_rho + tiny) * direction
            matvec = self._times(direction) + penalties * direction
            step_size = rho / ((direction * matvec).sum(axis=0) + tiny)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            prev_rho = rho
        raise ArithmeticError(f"the effects have not converged after {MAX_STEPS} steps")

    def squared_error(self, means: np.ndarray, effects: np.ndarray) -> float:
        """Return a model's squared error on this dataset minus that of the mean-only baseline."""
        return float(
            (
                effects
                * (self._times(effects) - 2 * (self._sums - self.counts * means))
            ).sum()
        )


def _choose_penalties(
    training: _NormalEquations,
    validation: _NormalEquations,
    level_to_factor: np.ndarray,
    choices: Sequence[float],
) -> np.ndarray:
    """Return per-level penalties by selecting the best shared value, then tuning one factor at a time."""

    @cache
    def compute_validation_error(factor_penalties: tuple[float, ...]) -> float:
        effects = training.solve(
            np.array(factor_penalties)[level_to_factor, None], _TRIAL_TOLERANCE
        )
        return validation.squared_error(training.means, effects)

    n_factors = level_to_factor.max() + 1
    best = min(
        ((choice,) * n_factors for choice in choices), key=compute_validation_error
    )
    for i in range(n_factors):
        best = min(
            (best, *((*best[:i], choice, *best[i + 1 :]) for choice in choices)),
            key=compute_validation_error,
        )
    return np.array(best)[level_to_factor, None]


def fit_additive(
    rows: DataFrame,
    factors: Sequence[str],
    targets: Sequence[str],
    penalties: Sequence[float],
    validation: str = "false",
) -> DataFrame:
    """Fit an additive model by least squares with a separate L2 penalty for each factor.

    Each factor's penalty is selected from ``penalties`` (all positive) by holdout validation on the rows matching
    the SQL predicate ``validation``. If either split is empty, the first penalty is used. The final model is fitted
    on all rows. It has one row per ``factor`` and ``level``, with ``n_rows`` and the effect on each target, plus a
    row with factor 'overall' that holds the target means. Null is treated as a regular level.
    """
    pairs = _aggregate_level_pairs(rows, factors, targets, validation)
    levels = pd.Index(pairs["a"].unique())
    factor_names, level_values = zip(
        (OVERALL, ""), *(label.split("=", 1) for label in levels)
    )
    level_penalties = np.full((len(levels), 1), float(penalties[0]))
    if pairs["validates"].nunique() == 2:
        split_equations = (
            _NormalEquations(split, levels, targets)
            for _, split in pairs.groupby("validates")
        )
        level_penalties = _choose_penalties(
            *split_equations,
            pd.Index(factors).get_indexer(factor_names[1:]),
            list(map(float, penalties)),
        )

    equations = _NormalEquations(pairs, levels, targets)
    n_rows = np.append(equations.counts.sum() // len(factors), equations.counts)
    coefficients = dict(
        zip(
            targets,
            np.vstack(
                [equations.means, equations.solve(level_penalties, _TOLERANCE)]
            ).T,
        )
    )
    model = pa.table(
        {
            "factor": factor_names,
            "level": level_values,
            "n_rows": n_rows,
            **coefficients,
        }
    )
    return rows.sparkSession.createDataFrame(model)


def apply_additive(
    rows: DataFrame, model: DataFrame, factors: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Add ``expected_<target>`` prediction columns. Levels not seen in training contribute zero."""
    means = model.where(F.col("factor") == OVERALL).first()
    model, joined_df = broadcast_if_small(model), rows
    for factor in factors:
        effects = model.where(F.col("factor") == factor).select(
            F.struct("level", *targets).alias(f"_{factor}")
        )
        joined_df = joined_df.join(
            effects, F.expr(f"{_level(factor)} = _{factor}.level"), "left"
        )
    prediction_exprs = (
        " + ".join(
            [
                f"{means[target]!r}D",
                *(f"coalesce(_{factor}.{target}, 0)" for factor in factors),
            ]
        )
        + f" AS expected_{target}"
        for target in targets
    )
    return joined_df.selectExpr(*rows.columns, *prediction_exprs)
