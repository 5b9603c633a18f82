"""BG/NBD repeat-purchase and gamma-gamma spend models, and discounted lifetime value.

Both likelihoods are summed by executors: every Newton step scores a small
stencil of parameters in one pass, and only one number per parameter set comes
back. BG/NBD depends on customers only through (frequency, recency, age) in
whole days, so equal ones are counted first. Predictions are Arrow-batched
column functions of the fitted parameters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_lgamma = np.vectorize(math.lgamma)


def _betaln(a, b):
    return _lgamma(a) + _lgamma(b) - _lgamma(a + b)


def bgnbd_loglik(params: np.ndarray, x: np.ndarray, tx: np.ndarray, t: np.ndarray, w: np.ndarray) -> float:
    """Weighted BG/NBD log-likelihood (Fader, Hardie and Lee 2005)."""
    r, alpha, a, b = params
    counts, of = np.unique(x, return_inverse=True)  # gamma functions are looked up per distinct count
    a1 = (_lgamma(r + counts) - math.lgamma(r) + r * math.log(alpha))[of]
    a2 = (_betaln(a, b + counts) - _betaln(a, b))[of]
    a3 = -(r + x) * np.log(alpha + t)
    with np.errstate(divide="ignore", invalid="ignore"):
        a4 = np.where(x > 0, np.log(a) - np.log(np.maximum(b + x - 1, 1e-300)) - (r + x) * np.log(alpha + tx), -np.inf)
    return float(np.sum(w * (a1 + a2 + np.logaddexp(a3, a4))))


def nelder_mead(f, x0: np.ndarray, step: float = 0.5, tol: float = 1e-10, max_iter: int = 5000) -> np.ndarray:
    """Minimise f with the Nelder–Mead simplex."""
    n = len(x0)
    simplex = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    values = [f(s) for s in simplex]
    for _ in range(max_iter):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) < tol * (abs(values[0]) + tol):
            break
        centre = np.mean(simplex[:-1], axis=0)
        refl = centre + (centre - simplex[-1])
        fr = f(refl)
        if fr < values[0]:
            exp = centre + 2 * (centre - simplex[-1])
            fe = f(exp)
            simplex[-1], values[-1] = (exp, fe) if fe < fr else (refl, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = refl, fr
        else:
            con = centre + 0.5 * (simplex[-1] - centre)
            fc = f(con)
            if fc < values[-1]:
                simplex[-1], values[-1] = con, fc
            else:
                simplex = [simplex[0] + 0.5 * (s - simplex[0]) for s in simplex]
                values = [f(s) for s in simplex]
    return simplex[int(np.argmin(values))]


def fit_bgnbd(summary: DataFrame, penalizer: float = 0.001) -> dict:
    """Fit (r, α, a, b) on per-customer frequency, recency_days and t_days."""
    grid = summary.groupBy("frequency", "recency_days", "t_days").agg(F.count(F.lit(1)).cast("double").alias("w")).select(
        F.col("frequency").cast("double").alias("x"), F.col("recency_days").cast("double").alias("tx"),
        F.col("t_days").cast("double").alias("t"), "w")
    best = _fit_by_newton(grid, lambda p, rows: bgnbd_loglik(p, *(rows[c].to_numpy() for c in ("x", "tx", "t", "w"))), "w",
                          np.log(np.array([1.0, 10.0, 1.0, 1.0])), np.exp, penalizer)
    return dict(zip(["r", "alpha", "a", "b"], map(float, best)))


def hyp2f1(a: np.ndarray, b: np.ndarray, c: np.ndarray, z: np.ndarray, terms: int = 2000) -> np.ndarray:
    """Gauss hypergeometric series for |z| < 1."""
    total = np.ones_like(z, dtype=float)
    term = np.ones_like(z, dtype=float)
    for k in range(terms):
        term = term * (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total = total + term
        if np.all(np.abs(term) < 1e-15 * np.abs(total)):
            break
    return total


def bgnbd_expected(params: dict, x, tx, t, horizon) -> np.ndarray:
    """Expected purchases in the next ``horizon`` days given (x, t_x, T)."""
    r, alpha, a, b = params["r"], params["alpha"], params["a"], params["b"]
    x, tx, t, h = (np.asarray(v, dtype=float) for v in (x, tx, t, horizon))
    z = h / (alpha + t + h)
    f = hyp2f1(r + x, b + x, a + b + x - 1, z)
    num = (a + b + x - 1) / (a - 1) * (1 - ((alpha + t) / (alpha + t + h)) ** (r + x) * f)
    den = 1 + np.where(x > 0, a / np.maximum(b + x - 1, 1e-300) * ((alpha + t) / (alpha + tx)) ** (r + x), 0.0)
    return num / den


def expected_purchases(params: dict, horizon: float) -> "callable":
    """A column function (frequency, recency, age) → expected purchases in the next ``horizon`` days."""
    @F.pandas_udf(T.DoubleType())
    def predict(x: pd.Series, tx: pd.Series, t: pd.Series) -> pd.Series:
        return pd.Series(bgnbd_expected(params, x, tx, t, horizon))
    return predict


def _gg_terms(p, q, g, x, m):
    px = p * x
    return (_lgamma(px + q) - _lgamma(px) - math.lgamma(q) + q * math.log(g) + (px - 1) * np.log(m)
            + px * np.log(x) - (px + q) * np.log(g + m * x))


def gamma_gamma_loglik(params, x: np.ndarray, m: np.ndarray) -> float:
    """Gamma-gamma log-likelihood of repeat buyers' mean spend ``m`` over ``x`` repeat purchases."""
    p, q, g = params
    return float(np.sum(_gg_terms(p, q, g, x, m)))


def _stencil(h: float, k: int) -> np.ndarray:
    """Centre, ±h on each of ``k`` axes and the four ±h corners of each pair of axes."""
    eye = np.eye(k)
    pts = [np.zeros(k)] + [s * h * eye[i] for i in range(k) for s in (1, -1)]
    pts += [h * (si * eye[i] + sj * eye[j]) for i in range(k) for j in range(i + 1, k) for si in (1, -1) for sj in (1, -1)]
    return np.array(pts)


def _newton_parts(f: np.ndarray, h: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian from objective values on ``_stencil(h, k)`` by central differences."""
    g = np.array([(f[1 + 2 * i] - f[2 + 2 * i]) / (2 * h) for i in range(k)])
    hess = np.diag([(f[1 + 2 * i] - 2 * f[0] + f[2 + 2 * i]) / (h * h) for i in range(k)])
    at = 1 + 2 * k
    for i in range(k):
        for j in range(i + 1, k):
            pp, pm, mp, mm = f[at:at + 4]
            hess[i, j] = hess[j, i] = (pp - pm - mp + mm) / (4 * h * h)
            at += 4
    return g, hess


def _fit_by_newton(data: DataFrame, loglik: Callable[[np.ndarray, pd.DataFrame], float], weight: str, start: np.ndarray,
                   natural: Callable[[np.ndarray], np.ndarray], penalizer: float, iterations: int = 60) -> np.ndarray:
    """Parameters of the greatest mean log-likelihood less ``penalizer`` times their squares, by damped Newton steps.

    Steps are taken on free parameters that ``natural`` maps to the model's.
    Each pass over ``data`` scores a finite-difference stencil around the
    current point, so only a few dozen numbers per task leave the executors. A
    step that does not lower the objective is halved.
    """
    data = data.persist()
    n, k, h = max(data.agg(F.sum(weight)).first()[0] or 0.0, 1.0), len(start), 1e-3

    def objective(theta: np.ndarray) -> np.ndarray:
        candidates = natural(theta + _stencil(h, k))

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(candidates))
            for rows in batches:
                total += [loglik(c, rows) for c in candidates]
            yield pd.DataFrame({"i": np.arange(len(candidates)), "ll": total})

        sums = data.mapInPandas(partial, "i long, ll double").groupBy("i").agg(F.sum("ll")).collect()
        total = np.zeros(len(candidates))
        for i, value in sums:
            total[i] = value
        return -total / n + penalizer * np.sum(candidates ** 2, axis=1)

    theta, f = start, objective(start)
    for _ in range(iterations):
        g, hess = _newton_parts(f, h, k)
        w, v = np.linalg.eigh(hess)
        step = -(v @ ((v.T @ g) / np.maximum(np.abs(w), 1e-6)))
        step *= min(1.0, 2.0 / max(float(np.max(np.abs(step))), 1e-300))
        moved = False
        for _ in range(30):
            ahead = objective(theta + step)
            if np.isfinite(ahead[0]) and ahead[0] <= f[0]:
                theta, f, moved = theta + step, ahead, True
                break
            step = step / 2
        if not moved or float(np.max(np.abs(step))) < 1e-7:
            break
    data.unpersist()
    return natural(theta)


def _spend_parameters(theta: np.ndarray) -> np.ndarray:
    """(p, q, γ) with q above 1, without which customers in general have no finite mean spend."""
    out = np.exp(theta)
    out[..., 1] += 1.0
    return out


def fit_gamma_gamma(repeat: DataFrame, frequency: str = "frequency", monetary: str = "monetary_value", penalizer: float = 0.001) -> dict:
    """Fit (p, q, γ) on repeat buyers' number of repeat purchases and mean spend."""
    data = repeat.select(F.col(frequency).cast("double").alias("x"), F.col(monetary).cast("double").alias("m"), F.lit(1.0).alias("w")) \
        .filter((F.col("x") > 0) & (F.col("m") > 0))
    p, q, g = _fit_by_newton(data, lambda c, rows: gamma_gamma_loglik(c, rows["x"].to_numpy(), rows["m"].to_numpy()), "w",
                             np.zeros(3), _spend_parameters, penalizer)
    return {"p": float(p), "q": float(q), "gamma": float(g)}


def expected_spend(params: dict, frequency: Column, monetary: Column) -> Column:
    """Gamma-gamma expected mean spend p(γ + x·m)/(p·x + q − 1) (population mean for x = 0)."""
    p, q, g = params["p"], params["q"], params["gamma"]
    x = frequency.cast("double")
    m = monetary.cast("double")
    return (F.lit(g) + x * m) * F.lit(p) / (F.lit(p) * x + F.lit(q - 1))


def lifetime_value_by_month(params: dict, months: int = 12, rate: float = 0.01, days_per_month: int = 30):
    """Column function (x, t_x, T, spend) → discounted value up to the end of each month, an array that never falls."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def value(x: pd.Series, tx: pd.Series, t: pd.Series, spend: pd.Series) -> pd.Series:
        bought = np.stack([bgnbd_expected(params, x, tx, t, m * days_per_month) for m in range(1, months + 1)], axis=1)
        gained = np.maximum(np.diff(bought, axis=1, prepend=0.0), 0.0) / (1 + rate) ** np.arange(1, months + 1)
        return pd.Series(list(np.cumsum(gained * spend.to_numpy()[:, None], axis=1)))
    return value


def lifetime_value(params: dict, months: int = 12, rate: float = 0.01, days_per_month: int = 30):
    """Column function (x, t_x, T, spend) → Σ spend·ΔE[purchases in month]/(1 + rate)^month."""
    by_month = lifetime_value_by_month(params, months, rate, days_per_month)
    return lambda *columns: F.element_at(by_month(*columns), -1)
