"""Plain-Python statements of a few jobs, row by row, for differential tests."""

from __future__ import annotations

import json
import math
import re

_WORD = re.compile(r"\w+")


def python_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _py_float(v):
    try:
        return float(v)
    except (ValueError, TypeError, OverflowError):
        return None


def nested_leaves(rec_id: int, payload: str | None) -> list[tuple]:
    """``(rec_id, path, kind, depth, raw, number, is_numeric)`` rows for one record."""
    if payload is None:
        return []
    try:
        doc = json.loads(payload)
    except ValueError:
        return []
    out = []

    def walk(node, path, depth):
        if isinstance(node, list):
            for i, item in enumerate(node):
                walk(item, f"{path}[{i}]", depth + 1)
        elif isinstance(node, dict):
            for k, item in node.items():
                num = _py_float(k)
                out.append((rec_id, f"{path}.{k}", "key", depth + 1, k, num, num is not None))
                walk(item, f"{path}.{k}", depth + 1)
        else:
            if node is None:
                raw, num = None, None
            elif isinstance(node, bool):
                raw, num = ("true" if node else "false"), float(node)
            elif isinstance(node, str):
                raw, num = node, _py_float(node)
            else:
                raw, num = json.dumps(node), float(node)
            out.append((rec_id, path, "value", depth, raw, num, num is not None))

    walk(doc, "$", 0)
    return out


def average_ranks(values: list[float]) -> list[float]:
    order = sorted(range(len(values)), key=lambda i: values[i])
    ranks = [0.0] * len(values)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and values[order[j + 1]] == values[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2.0 + 1.0
        i = j + 1
    return ranks


def pearson(x: list[float], y: list[float]) -> float | None:
    n = len(x)
    if n < 2:
        return None
    mx, my = sum(x) / n, sum(y) / n
    sxx = sum((a - mx) ** 2 for a in x)
    syy = sum((b - my) ** 2 for b in y)
    if sxx == 0 or syy == 0:
        return None
    return sum((a - mx) * (b - my) for a, b in zip(x, y)) / math.sqrt(sxx * syy)


def shapiro_wilk(values: list[float]) -> tuple[float, float]:
    """Royston's W and p by direct summation over the sorted sample."""
    from statistics import NormalDist

    nd = NormalDist()
    x = sorted(values)
    n = len(x)
    m = [nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    s = sum(v * v for v in m)
    u = 1 / math.sqrt(n)

    def poly(c, z):
        return sum(ci * z ** k for k, ci in enumerate(c))

    a = [mi / math.sqrt(s) for mi in m]
    if n == 3:
        a = [-math.sqrt(0.5), 0.0, math.sqrt(0.5)]
    else:
        an = m[-1] / math.sqrt(s) + poly((0, .221157, -.147981, -2.07119, 4.434685, -2.706056), u)
        if n > 5:
            an1 = m[-2] / math.sqrt(s) + poly((0, .042981, -.293762, -1.752461, 5.682633,
                                               -3.582633), u)
            phi = (s - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = [mi / math.sqrt(phi) for mi in m]
            a[-1], a[0], a[-2], a[1] = an, -an, an1, -an1
        else:
            phi = (s - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a = [mi / math.sqrt(phi) for mi in m]
            a[-1], a[0] = an, -an
    mean = sum(x) / n
    w = sum(ai * xi for ai, xi in zip(a, x)) ** 2 / sum((xi - mean) ** 2 for xi in x)
    w = min(w, 1.0)
    if n == 3:
        return w, max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        y = -math.log(gamma - math.log(1 - w))
        mu = poly((0.544, -0.39978, 0.025054, -6.714e-4), n)
        sigma = math.exp(poly((1.3822, -0.77857, 0.062767, -0.0020322), n))
    else:
        ln = math.log(n)
        y = math.log(1 - w)
        mu = poly((-1.5861, -0.31082, -0.083751, 0.0038915), ln)
        sigma = math.exp(poly((-0.4803, -0.082676, 0.0030302), ln))
    return w, 1 - nd.cdf((y - mu) / sigma)
