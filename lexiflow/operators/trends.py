"""Trend fits over aggregated series (for example polarity per year).

Both fits run on a series that is already aggregated - one row per x value of
each group - never on raw tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def linear_trend(series: DataFrame, x: str, y: str, by=()) -> DataFrame:
    """Unweighted least-squares line of ``y`` on ``x`` per group, with fitted values.

    Rows with a NULL ``x`` are dropped.  With fewer than two distinct x values
    the slope, intercept and fitted value are NULL.
    """
    by = list(by)
    group = Window.partitionBy(*by)
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    fit = (series.where(F.col(x).isNotNull() & F.col(y).isNotNull())
           .withColumn("slope", F.regr_slope(ys, xs).over(group))
           .withColumn("intercept", F.regr_intercept(ys, xs).over(group)))
    return fit.select(*by, x, y, (F.col("intercept") + F.col("slope") * xs).alias("fitted"),
                      "slope", "intercept")


def _grid(series: DataFrame, x: str, by: list[str], span: float, points: int) -> DataFrame:
    """Per group: n, q = floor(span * n) and ``points`` evenly spaced x values."""
    step = (F.col("_max") - F.col("_min")) / F.lit(max(points - 1, 1))
    return (series.groupBy(*by)
            .agg(F.count("*").alias("_n"), F.min(x).alias("_min"), F.max(x).alias("_max"))
            .withColumn("_q", F.floor(F.lit(span) * F.col("_n")).cast("int"))
            .withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("_x0", F.col("_min") + F.col("grid_index") * step)
            .select(*by, "grid_index", "_x0", "_q"))


def loess_trend(series: DataFrame, x: str, y: str, by=(), span: float = 0.75,
                points: int = 80) -> DataFrame:
    """Local quadratic smooth of ``y`` on ``x`` evaluated on an even grid.

    At each grid value x0 the bandwidth h is the distance to the
    ``floor(span * n)``-th nearest point (ties counted separately); points
    closer than h get tricube weights ``(1 - (d/h)^3)^3``.  The fitted value is
    the constant term of the weighted least-squares quadratic in (x - x0),
    solved from eight weighted moments.  It is NULL when fewer than three
    points have positive weight or the system is singular.

    Each group's grid meets every point of that group: the cost is
    ``points`` times the group's series length, which the aggregation bounds
    (one row per distinct x, for example one per year).
    """
    out_by = list(by)
    pts = series.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    if not out_by:
        pts = pts.withColumn("_all", F.lit(0))
    by = out_by or ["_all"]
    pts = pts.select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    grid = _grid(pts, "_x", by, span, points)
    cond = [grid[c].eqNullSafe(pts[c]) for c in by]
    pairs = (grid.join(pts, cond, "inner")
             .select(*[grid[c] for c in by], "grid_index", "_x0", "_q", "_x", "_y"))
    pairs = pairs.withColumn("_d", F.abs(F.col("_x") - F.col("_x0")))
    cell = [*by, "grid_index"]
    nearest = Window.partitionBy(*cell).orderBy("_d", "_x")
    pairs = (pairs.withColumn("_rank", F.row_number().over(nearest))
             .withColumn("_h", F.max(F.when(F.col("_rank") == F.col("_q"), F.col("_d")))
                         .over(Window.partitionBy(*cell))))
    u = F.try_divide(F.col("_x") - F.col("_x0"), F.col("_h"))
    w = F.when(F.col("_d") < F.col("_h"),
               F.pow(1 - F.pow(F.try_divide(F.col("_d"), F.col("_h")), 3), 3)).otherwise(0.0)
    pairs = pairs.withColumn("_w", w).withColumn("_u", u)

    def wu(k):
        return F.col("_w") * F.pow(F.col("_u"), k)

    m = pairs.groupBy(*cell).agg(
        F.first("_x0").alias("x"),
        F.count_if(F.col("_w") > 0).alias("_npos"),
        *[F.sum(wu(k)).alias(f"_s{k}") for k in range(5)],
        *[F.sum(wu(k) * F.col("_y")).alias(f"_t{k}") for k in range(3)],
    )
    s = [F.col(f"_s{k}") for k in range(5)]
    t = [F.col(f"_t{k}") for k in range(3)]
    det = (s[0] * (s[2] * s[4] - s[3] * s[3]) - s[1] * (s[1] * s[4] - s[3] * s[2])
           + s[2] * (s[1] * s[3] - s[2] * s[2]))
    det_a = (t[0] * (s[2] * s[4] - s[3] * s[3]) - s[1] * (t[1] * s[4] - s[3] * t[2])
             + s[2] * (t[1] * s[3] - s[2] * t[2]))
    fitted = F.when((F.col("_npos") >= 3) & (det != 0), F.try_divide(det_a, det))
    return m.select(*out_by, F.col("grid_index").cast("int"), F.col("x").cast("double"), fitted.alias("fitted"))
