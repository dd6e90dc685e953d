"""The standard normal distribution as Spark expressions.

``normal_quantile`` is Wichura's algorithm AS 241 (PPND16, Applied Statistics
37, 1988), accurate to about 1e-16, written as a Column expression so it runs
inside whole-stage code generation.  ``normal_upper_tail`` is only needed on a
few aggregated rows, so it is an Arrow-batched pandas UDF around ``math.erfc``.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

# Ship this module's code with its pandas UDFs, so Python workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# AS 241 coefficients, highest power first: central region |q| <= 0.425.
CENTRAL_NUM = (2509.0809287301226727, 33430.575583588128105, 67265.770927008700853,
               45921.953931549871457, 13731.693765509461125, 1971.5909503065514427,
               133.14166789178437745, 3.387132872796366608)
CENTRAL_DEN = (5226.495278852854561, 28729.085735721942674, 39307.89580009271061,
               21213.794301586595867, 5394.1960214247511077, 687.1870074920579083,
               42.313330701600911252, 1.0)
# Intermediate tail, r = sqrt(-log(min(p, 1 - p))) - 1.6 for r <= 5.
NEAR_NUM = (7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177,
            1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
            4.6303378461565452959, 1.42343711074968357734)
NEAR_DEN = (1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966,
            0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
            2.05319162663775882187, 1.0)
# Far tail, r = sqrt(-log(min(p, 1 - p))) - 5.
FAR_NUM = (2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
           0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
           5.4637849111641143699, 6.6579046435011037772)
FAR_DEN = (2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
           7.868691311456132591e-4, 0.0148753612908506148525, 0.13692988092273580531,
           0.59983220655588793769, 1.0)


def _poly(coefs: tuple[float, ...], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Φ⁻¹(p) for 0 < p < 1 (NULL outside)."""
    q = p - 0.5
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(CENTRAL_NUM, r_central) / _poly(CENTRAL_DEN, r_central)
    r = F.sqrt(-F.log(F.least(p, 1 - p)))
    near = _poly(NEAR_NUM, r - 1.6) / _poly(NEAR_DEN, r - 1.6)
    far = _poly(FAR_NUM, r - 5.0) / _poly(FAR_DEN, r - 5.0)
    tail = F.when(r <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    value = F.when(F.abs(q) <= 0.425, central).otherwise(tail)
    return F.when((p > 0) & (p < 1), value)


def with_normal_quantile(df: DataFrame, p: str, out: str) -> DataFrame:
    """Add column ``out`` = Φ⁻¹(``p``), staged over three projections.

    Written as one expression, every use of ``q`` and ``r`` would repeat their
    sub-trees and the generated code would grow past what the JIT compiles;
    staging keeps each projection small (Catalyst keeps a projection separate
    when merging it would repeat non-trivial expressions).
    """
    q = F.col(p) - 0.5
    staged = df.withColumns({
        "_nq_q": q,
        "_nq_r": F.sqrt(-F.log(F.least(F.col(p), 1 - F.col(p)))),
    }).withColumns({
        "_nq_rc": F.lit(0.180625) - F.col("_nq_q") * F.col("_nq_q"),
        "_nq_rn": F.col("_nq_r") - F.when(F.col("_nq_r") <= 5.0, 1.6).otherwise(5.0),
    })
    rc, rn = F.col("_nq_rc"), F.col("_nq_rn")
    central = F.col("_nq_q") * _poly(CENTRAL_NUM, rc) / _poly(CENTRAL_DEN, rc)
    near = _poly(NEAR_NUM, rn) / _poly(NEAR_DEN, rn)
    far = _poly(FAR_NUM, rn) / _poly(FAR_DEN, rn)
    tail = F.when(F.col("_nq_r") <= 5.0, near).otherwise(far)
    tail = F.when(F.col("_nq_q") < 0, -tail).otherwise(tail)
    value = F.when(F.abs(F.col("_nq_q")) <= 0.425, central).otherwise(tail)
    return staged.withColumn(out, F.when((F.col(p) > 0) & (F.col(p) < 1), value)).drop(
        "_nq_q", "_nq_r", "_nq_rc", "_nq_rn")


def normal_quantile_scalar(p: float) -> float:
    """The same AS 241 evaluation on a Python float."""
    def poly(coefs, x):
        acc = coefs[0]
        for c in coefs[1:]:
            acc = acc * x + c
        return acc
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * poly(CENTRAL_NUM, r) / poly(CENTRAL_DEN, r)
    r = math.sqrt(-math.log(min(p, 1 - p)))
    if r <= 5.0:
        v = poly(NEAR_NUM, r - 1.6) / poly(NEAR_DEN, r - 1.6)
    else:
        v = poly(FAR_NUM, r - 5.0) / poly(FAR_DEN, r - 5.0)
    return -v if q < 0 else v


@pandas_udf(T.DoubleType())
def normal_upper_tail(z: pd.Series) -> pd.Series:
    """1 − Φ(z), evaluated with ``erfc`` for accuracy far in the tail."""
    return pd.Series([None if pd.isna(v) else 0.5 * math.erfc(float(v) / math.sqrt(2.0))
                      for v in z], dtype="float64")
