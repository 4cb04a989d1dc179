"""L2-regularized logistic regression fitted by distributed Newton steps.

The objective is 0.5 * |w|^2 + C * sum_i logloss_i with an unpenalized
intercept. Each Newton iteration is one pass over the rows: every task
computes the partial loss, gradient and Hessian of its rows with NumPy,
the partials are summed by a Spark aggregate keyed by matrix position, and
only the (p+1)^2 summed entries reach the driver, where the p+1 system is
solved. The objective is strictly convex, so a damped Newton method converges
to its unique optimum in a handful of passes, far tighter than first-order
solvers on unscaled features. Each partition emits one set of partial sums,
so a pass shuffles (p+1)^2 numbers per partition whatever the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LogisticFit:
    coefficients: np.ndarray
    intercept: float
    iterations: int
    loss: float


def _partials(w: np.ndarray, c: float):
    """Partial sums of a partition whose rows hold the feature array and the label, and nothing else."""
    q = len(w)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sums over all Arrow batches of the partition, emitted once per partition.
        packed = np.zeros(1 + q + q * q)
        seen = False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            seen = True
            x = np.ones((batch.num_rows, q))
            x[:, :-1] = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, q - 1)
            y = batch.column(1).to_numpy(zero_copy_only=False)
            z = x @ w
            p = 1.0 / (1.0 + np.exp(-z))
            packed[0] += c * float(np.sum(np.logaddexp(0.0, z) - y * z))
            packed[1:1 + q] += c * (x.T @ (p - y))
            packed[1 + q:] += c * ((x.T * (p * (1.0 - p))) @ x).reshape(q * q)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(packed))), pa.array(packed)], names=["pos", "val"])

    return run


def _evaluate(rows: DataFrame, features: str, label: str, w: np.ndarray, c: float) -> tuple[float, np.ndarray, np.ndarray]:
    q = len(w)
    read = rows.select(features, F.col(label).cast("double"))  # other columns would travel to Python on every pass
    parts = read.mapInArrow(_partials(w, c), "pos long, val double")
    summed = sorted(parts.groupBy("pos").agg(F.sum("val").alias("val")).collect(), key=lambda r: r["pos"])
    vec = np.zeros(1 + q + q * q)
    for r in summed:
        vec[r["pos"]] = r["val"]
    penalty = np.r_[np.ones(q - 1), 0.0]
    loss = vec[0] + 0.5 * float(np.sum(w[:-1] ** 2))
    grad = vec[1:1 + q] + penalty * w
    hess = vec[1 + q:].reshape(q, q) + np.diag(penalty)
    return loss, grad, hess


def fit_logistic(
    rows: DataFrame, features: str, label: str, c: float = 1.0, max_iter: int = 100, tol: float = 1e-10
) -> LogisticFit:
    """Fit on `rows` (an array<double> feature column and a 0/1 label); rows should be cached."""
    first = rows.select(F.size(features).alias("n")).filter(F.col("n").isNotNull()).limit(1).collect()
    p = first[0]["n"] if first else 0
    w = np.zeros(p + 1)
    loss, grad, hess = _evaluate(rows, features, label, w, c)
    it = 0
    for it in range(1, max_iter + 1):
        scale = 1.0 / np.sqrt(np.maximum(np.diag(hess), 1e-300))
        step = scale * np.linalg.solve(hess * np.outer(scale, scale), grad * scale)
        t = 1.0
        while True:
            cand = w - t * step
            c_loss, c_grad, c_hess = _evaluate(rows, features, label, cand, c)
            if c_loss <= loss + 1e-12 * abs(loss) or t < 1e-6:
                break
            t *= 0.5
        converged = np.max(np.abs(t * step) / np.maximum(np.abs(cand), 1.0)) < tol
        w, loss, grad, hess = cand, c_loss, c_grad, c_hess
        if converged:
            break
    return LogisticFit(w[:-1].copy(), float(w[-1]), it, float(loss))


def probability(features: str, fit: LogisticFit) -> Column:
    """P(label = 1) for an array<double> feature column, as a JVM-side expression."""
    weights = F.array(*[F.lit(float(v)) for v in fit.coefficients])
    dot = F.aggregate(F.zip_with(F.col(features), weights, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(dot + F.lit(fit.intercept))))
