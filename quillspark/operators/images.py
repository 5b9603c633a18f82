"""Image tables: one row per image with a flat row-major pixel array.

Per-image work (scaling, hotspot regions, peak location) runs as Arrow
batches over partitions of images; global intensity limits come from exact
quantiles over all pixels.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.operators.binning import exact_quantiles

HOTSPOT_SCHEMA = ("hotspot_count long, largest_area double, largest_eccentricity double, "
                  "largest_centre_distance double, max_intensity double, mean_intensity double, peak_x long, peak_y long")


def intensity_limits(images: DataFrame, pixels: str, lo: float = 0.01, hi: float = 0.99) -> tuple[float, float]:
    """Global pixel quantiles used as the clipping range."""
    flat = images.select(F.explode(pixels).alias("_px"))
    vmin, vmax = exact_quantiles(flat, "_px", [lo, hi])
    return float(vmin), float(vmax)


def _regions(mask: np.ndarray) -> list[np.ndarray]:
    """4-connected regions of a boolean mask as arrays of (row, col)."""
    seen = np.zeros_like(mask, dtype=bool)
    regions = []
    h, w = mask.shape
    for r0 in range(h):
        for c0 in range(w):
            if mask[r0, c0] and not seen[r0, c0]:
                stack, cells = [(r0, c0)], []
                seen[r0, c0] = True
                while stack:
                    r, c = stack.pop()
                    cells.append((r, c))
                    for dr, dc in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                        rr, cc = r + dr, c + dc
                        if 0 <= rr < h and 0 <= cc < w and mask[rr, cc] and not seen[rr, cc]:
                            seen[rr, cc] = True
                            stack.append((rr, cc))
                regions.append(np.array(cells, dtype=float))
    return regions


def hotspot_row(img: np.ndarray, percentile: float) -> tuple:
    """Hotspot count, largest region's area, eccentricity and centre distance, intensity summary and peak."""
    h, w = img.shape
    centre = np.array([(h - 1) / 2.0, (w - 1) / 2.0])
    mask = img > np.percentile(img, percentile)
    regions = _regions(mask)
    peak = int(np.argmax(img.ravel()))
    summary = (float(img.max()), float(img.mean()), peak % w, peak // w)
    if not regions:
        return (0, 0.0, 0.0, float(np.linalg.norm(centre))) + summary
    big = max(regions, key=len)
    cov = np.cov(big.T) if len(big) > 1 else np.zeros((2, 2))
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1] if len(big) > 1 else np.zeros(2)
    ecc = math.sqrt(1 - eig[1] / eig[0]) if eig[0] > 0 else 0.0
    dist = float(np.linalg.norm(big.mean(axis=0) - centre))
    return (len(regions), float(len(big)), float(ecc), dist) + summary


def readable(pixels: Column, height: Column, width: Column) -> Column:
    """Whether an image has all its pixels and each is a number."""
    numbers = F.forall(pixels, lambda x: x.isNotNull() & ~F.isnan(x))
    return F.coalesce((F.size(pixels) == height * width) & (F.size(pixels) > 0) & numbers, F.lit(False))


def hotspot_features(images: DataFrame, key: str, vmin: float, vmax: float, percentile: float = 90.0) -> DataFrame:
    """Scale pixels to [0, 1] between vmin and vmax, then describe hotspot regions and the peak per image.

    ``images`` has ``key``, height, width and pixels (row by row) of readable images.
    """
    out_schema = f"{key} {images.schema[key].dataType.simpleString()}, {HOTSPOT_SCHEMA}"
    columns = [key, *(part.split()[0] for part in HOTSPOT_SCHEMA.split(", "))]

    def run(batches):
        for pdf in batches:
            rows = []
            for k, h, w, px in zip(pdf[key], pdf["height"], pdf["width"], pdf["pixels"]):
                img = np.clip((np.asarray(px, dtype=float).reshape(h, w) - vmin) / ((vmax - vmin) or 1.0), 0.0, 1.0)
                rows.append((k,) + hotspot_row(img, percentile))
            yield pd.DataFrame(rows, columns=columns)

    return images.select(key, "height", "width", "pixels").mapInPandas(run, out_schema)


def peak_errors(images: DataFrame) -> DataFrame:
    """Distance in pixels from the hottest pixel of each image to its marked place (fault_x, fault_y).

    Adds error_px and guess_error_px, the mean distance over all pixels; both
    are null for images whose pixels or marked place cannot be read. The first
    of equally hot pixels is the peak; null and NaN pixels never are.
    """
    numbers = F.transform("pixels", lambda x: F.when(~F.isnan(x), x))
    peak = F.array_position(numbers, F.array_max(numbers)) - 1

    def distance(at: Column) -> Column:
        return F.hypot(at % F.col("width") - F.col("fault_x"), F.call_function("div", at, F.col("width")) - F.col("fault_y"))

    whole = ((F.size("pixels") == F.col("height") * F.col("width")) & F.array_max(numbers).isNotNull()
             & F.col("fault_x").isNotNull() & F.col("fault_y").isNotNull())
    places = F.sequence(F.lit(0).cast("long"), F.col("height") * F.col("width") - 1)
    guess = F.aggregate(places, F.lit(0.0), lambda total, at: total + distance(at)) / (F.col("height") * F.col("width"))
    return images.withColumns({"error_px": F.when(whole, distance(peak)), "guess_error_px": F.when(whole, guess)})
