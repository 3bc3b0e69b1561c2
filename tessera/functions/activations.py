"""Neural activation functions and score helpers as Column expressions.

All run JVM-side inside whole-stage code generation.  ``when`` is used instead
of ``greatest``/``least`` so that a NULL input stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RRELU_EVAL_SLOPE = 11.0 / 48.0  # mean of the U[1/8, 1/3] training slope
LEAKY_SLOPE = 0.1


def relu(x: Column) -> Column:
    return F.when(x > 0, x).when(x.isNotNull(), F.lit(0.0))


def relu6(x: Column) -> Column:
    return F.when(x > 6, F.lit(6.0)).when(x > 0, x).when(x.isNotNull(), F.lit(0.0))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def softplus(x: Column) -> Column:
    """ln(1 + e^x), written to avoid overflow for large x."""
    return F.when(x > 0, x + F.log1p(F.exp(-x))).otherwise(F.log1p(F.exp(x)))


def elu(x: Column) -> Column:
    return F.when(x > 0, x).otherwise(F.expm1(x))


def leaky_relu(x: Column, slope: float = LEAKY_SLOPE) -> Column:
    return F.when(x >= 0, x).otherwise(F.lit(slope) * x)


def rrelu_eval(x: Column) -> Column:
    return leaky_relu(x, RRELU_EVAL_SLOPE)


ACTIVATIONS = {
    "tanh": F.tanh,
    "sigmoid": sigmoid,
    "softplus": softplus,
    "relu": relu,
    "relu6": relu6,
    "elu": elu,
    "leaky_relu": leaky_relu,
    "rrelu_eval": rrelu_eval,
}


def argmax(scores: Column) -> Column:
    """0-based index of the largest element; the lowest index wins a tie."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
