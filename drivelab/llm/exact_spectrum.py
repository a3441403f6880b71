"""Eigenvalues and eigenvectors of a symmetric integer matrix without negative eigenvalues, to high precision.

The characteristic polynomial is exact: each task reduces the matrix to
Hessenberg form modulo a few primes and reads the polynomial off, and Chinese
remaindering joins the results.  All its roots are real, so the sign changes of
its coefficients after a shift count the roots beyond a point exactly, which
isolates each root.  Inverse iteration then gives the null-space vector of the
matrix minus each root.
"""

from __future__ import annotations

import math
from decimal import Context, Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

# Products of two residues must fit in 64 bits.
LARGEST_PRIME = 2**31 - 1
PRIMES_PER_TASK = 32
# Roots are found to 2**-FRACTION_BITS, vectors with DIGITS decimal digits.
FRACTION_BITS = 64
DIGITS = 100


def primes_below(limit: int, bits: int) -> list[int]:
    """The largest odd primes up to ``limit`` (at most 2**31) whose product has more than ``bits`` bits."""
    found, product, n = [], 1, limit - (limit % 2 == 0)
    while product.bit_length() <= bits + 1:
        # These three bases decide primality for all numbers under 4,759,123,141.
        if all(_passes(n, base) for base in (2, 7, 61)):
            found.append(n)
            product *= n
        n -= 2
    return found


def _passes(n: int, base: int) -> bool:
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    x = pow(base, (n - 1) >> twos, n)
    return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime, highest power first.  ``matrix`` holds residues."""
    h, d = matrix.astype(np.int64), len(matrix)
    for k in range(d - 2):
        rows = np.flatnonzero(h[k + 1 :, k])
        if not len(rows):
            continue
        pivot = k + 1 + rows[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % prime) % prime
        # The inverse operation on the columns keeps the polynomial.
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    # Polynomials of the leading blocks, by expansion along the last column; lowest power first.
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for m in range(1, d + 1):
        row = np.roll(leading[m - 1], 1) - int(h[m - 1, m - 1]) * leading[m - 1] % prime
        below = 1
        for i in range(m - 1, 0, -1):
            below = below * int(h[i, i - 1]) % prime
            if not below:
                break
            row -= below * int(h[i - 1, m - 1]) % prime * leading[i - 1] % prime
        leading[m] = row % prime
    return leading[d][::-1]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x - matrix), highest power first, for a matrix without negative eigenvalues."""
    d, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # By Maclaurin's inequality the coefficient of x**(d - k) is at most C(d, k) * (trace / d)**k.
    bits = max(math.comb(d, k).bit_length() + k * max(0, trace.bit_length() - d.bit_length() + 1) + 1 for k in range(d + 1))
    primes = primes_below(LARGEST_PRIME, bits + 1)

    def reduce(batches):
        for batch in batches:
            for prime in map(int, batch["prime"]):
                residues = np.array([[entry % prime for entry in row] for row in matrix], np.int64)
                yield pd.DataFrame({"prime": [prime], "coefficients": [polynomial_modulo(residues, prime)]})

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    rows = (spark.createDataFrame(pd.DataFrame({"prime": primes})).repartition(tasks)
            .mapInPandas(reduce, "prime long, coefficients array<long>").collect())
    product, result = math.prod(primes), [0] * (d + 1)
    for row in rows:
        others = product // row.prime
        unit = others * pow(others, -1, row.prime)
        result = [(r + unit * c) % product for r, c in zip(result, row.coefficients)]
    return [r - product if r > product // 2 else r for r in result]


def roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots are greater than ``point``, with multiplicity, if all roots are real."""
    shifted = list(polynomial)
    for end in range(len(shifted) - 1, 0, -1):
        for i in range(1, end + 1):
            shifted[i] += point * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value_at(polynomial: list[int], point: int) -> int:
    value = 0
    for c in polynomial:
        value = value * point + c
    return value


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest positive roots, falling, each as often as its multiplicity; fewer if there are fewer."""
    finer = [c << (FRACTION_BITS * k) for k, c in enumerate(polynomial)]
    top = 1 << max(0, -finer[1]).bit_length()
    known = {0: roots_beyond(finer, 0), top: 0}
    roots = []
    for rank in range(1, min(count, known[0]) + 1):
        # The root lies in (low, high]: ``rank`` roots or more are beyond low, fewer beyond high.
        low = max(p for p, n in known.items() if n >= rank)
        high = min(p for p, n in known.items() if n < rank)
        while high - low > 1 and known[low] - known[high] > 1:
            middle = (low + high) // 2
            known[middle] = roots_beyond(finer, middle)
            low, high = (middle, high) if known[middle] >= rank else (low, middle)
        # With one root between them, the sign at a point tells its side.
        positive = known[high] % 2 == 0
        while high - low > 1:
            middle = (low + high) // 2
            value = value_at(finer, middle)
            low, high = (low, middle) if value == 0 or (value > 0) == positive else (middle, high)
        with localcontext(Context(prec=DIGITS)):
            roots.append(Decimal(high) / (1 << FRACTION_BITS))
    return roots


def null_space_vectors(matrix: list[list[int]], roots: list[Decimal]) -> np.ndarray:
    """A unit eigenvector for each root, as columns; those of repeated roots are orthogonal."""
    d, found = len(matrix), []
    with localcontext(Context(prec=DIGITS)):
        whole = np.array([[Decimal(entry) for entry in row] for row in matrix], object)
        for root in roots:
            lower, upper, order = _triangular(whole - root * np.array([[Decimal(int(i == j)) for j in range(d)] for i in range(d)], object))
            vector = np.array([Decimal(1) / (i + 2 + len(found)) for i in range(d)], object)
            for _ in range(4):
                vector = vector[order]
                for i in range(d):
                    vector[i + 1 :] -= lower[i + 1 :, i] * vector[i]
                for i in range(d - 1, -1, -1):
                    vector[i] /= upper[i, i]
                    vector[:i] -= upper[:i, i] * vector[i]
                vector = vector / max(abs(v) for v in vector)
                for other in found:
                    vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array([[float(x) for x in v] for v in found]).reshape(len(found), d).T


def _triangular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Triangular factors of the rows in a returned order; a pivot of 0 becomes a very small number."""
    u, d = matrix.copy(), len(matrix)
    lower, order = np.full((d, d), Decimal(0), object), np.arange(d)
    tiny = max(abs(x) for x in u.flat) * Decimal(10) ** (20 - DIGITS) + Decimal(10) ** -DIGITS
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(u[k + i, k]))
        for rows in (u, lower, order):
            rows[[k, pivot]] = rows[[pivot, k]]
        if abs(u[k, k]) < tiny:
            u[k, k] = tiny
        lower[k + 1 :, k] = u[k + 1 :, k] / u[k, k]
        u[k + 1 :, k:] -= lower[k + 1 :, k, None] * u[k, k:]
    return lower, u, order
