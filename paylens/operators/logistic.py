"""Logistic regression by Newton's method, every step one pass of sums on the executors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.sources.catalog import materialize

MAX_STEPS = 40


def logistic_fit(df: DataFrame, outcome: str, inputs: list[str]) -> list[tuple[float, float, float]] | None:
    """``coefficient, standard error, p-value`` of the intercept and of each input.

    Fits ``ln(P / (1 - P))`` of boolean ``outcome`` as a linear function of
    ``inputs`` by maximum likelihood, over rows without nulls.  None if there is
    no unique finite maximum: something is constant, an input follows from the
    others, or the inputs separate the outcomes.

    Equal points are counted once before the first step.  Inputs are scaled to
    mean 0 and deviation 1 on the way; only sums reach the driver.
    """
    k = len(inputs)
    names = [f"x{i}" for i in range(k)]
    points = materialize(
        df.select(F.col(outcome).cast("int").alias("y"),
                  *[F.col(c).cast("double").alias(n) for c, n in zip(inputs, names)]).dropna()
        .groupBy(*names).agg(F.count(F.lit(1)).cast("double").alias("n"),
                             F.sum("y").cast("double").alias("yes")))
    first = points.agg(F.sum("n"), F.sum("yes"), *[F.sum(F.col("n") * F.col(x)) for x in names]).first()
    total, yes = first[0] or 0, first[1] or 0
    if not 0 < yes < total:
        return None
    mean = np.array(first[2:]) / total
    centred = [F.col(x) - float(m) for x, m in zip(names, mean)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    spread = np.zeros((k, k))
    for (i, j), value in zip(pairs, points.agg(*[
            F.sum(F.col("n") * centred[i] * centred[j]) for i, j in pairs]).first()):
        spread[i, j] = spread[j, i] = value / total
    scale = np.sqrt(np.diag(spread))
    if not (scale > 0).all() or np.linalg.eigvalsh(spread / np.outer(scale, scale)).min() < 1e-12:
        return None
    z = [F.lit(1.0), *[c / float(s) for c, s in zip(centred, scale)]]

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, its slope and the information matrix, each stable for large margins."""
        margin = sum((float(b) * x for b, x in zip(beta, z)), F.lit(0.0))
        low = 1 / (1 + F.exp(F.abs("m")))  # the smaller of P and 1 - P
        p, q = (F.when(F.col("m") < 0, a).otherwise(b) for a, b in ((low, 1 - low), (1 - low, low)))
        no = F.col("n") - F.col("yes")
        residual = F.col("yes") * q - no * p
        weight = F.col("n") * p * q
        places = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
        row = points.withColumn("m", margin).agg(
            F.sum(-F.log1p(F.exp(-F.abs("m"))) * F.col("n")
                  - F.when(F.col("m") > 0, no).otherwise(F.col("yes")) * F.abs("m")),
            *[F.sum(residual * x) for x in z], *[F.sum(weight * z[i] * z[j]) for i, j in places]).first()
        information = np.zeros((k + 1, k + 1))
        for (i, j), value in zip(places, row[k + 2:]):
            information[i, j] = information[j, i] = value
        return row[0], np.array(row[1:k + 2]), information

    beta = np.zeros(k + 1)
    likelihood, slope, information = sums(beta)
    for _ in range(MAX_STEPS):
        if np.linalg.cond(information) > 1e13:
            return None  # the likelihood has become flat: it grows for ever in some direction
        step = np.linalg.solve(information, slope)
        for _ in range(30):
            found = sums(beta + step)
            if found[0] >= likelihood - 1e-9 * abs(likelihood):
                break
            step /= 2
        beta = beta + step
        likelihood, slope, information = found
        if np.abs(step).max() < 1e-9 * (1 + np.abs(beta).max()):
            break
    else:
        return None  # each step of a separable fit is about as long as the last
    back = np.zeros((k + 1, k + 1))  # from scaled to original inputs
    back[0, 0] = 1
    back[0, 1:] = -mean / scale
    back[range(1, k + 1), range(1, k + 1)] = 1 / scale
    coefficients = back @ beta
    errors = np.sqrt(np.diag(back @ np.linalg.inv(information) @ back.T))
    return [(float(c), float(e), math.erfc(abs(c / e) / math.sqrt(2)))
            for c, e in zip(coefficients, errors)]
