import pytest

from lexiflow.operators import trends

YEARS = list(range(2000, 2008))
POLARITY = [3, 5, 4, 8, 7, 12, 9, 14]


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(list(zip(YEARS, POLARITY)), "year int, polarity bigint")


def test_linear(series):
    rows = trends.linear_trend(series, "year", "polarity").orderBy("year").collect()
    assert rows[0]["slope"] == pytest.approx(1.428571, abs=1e-6)
    assert rows[0]["intercept"] == pytest.approx(-2854.392857, abs=1e-6)
    assert rows[3]["fitted"] == pytest.approx(-2854.392857 + 1.428571428571 * 2003, abs=1e-5)


def test_linear_single_point_is_null(spark):
    one = spark.createDataFrame([(2000, 3), (None, 5)], "year int, polarity bigint")
    rows = trends.linear_trend(one, "year", "polarity").collect()
    assert len(rows) == 1 and rows[0]["slope"] is None and rows[0]["fitted"] is None


def test_loess_three_points(series):
    rows = trends.loess_trend(series, "year", "polarity", points=3).orderBy("grid_index").collect()
    assert [r["x"] for r in rows] == [2000.0, 2003.5, 2007.0]
    assert [r["fitted"] for r in rows] == pytest.approx([3.221672, 7.4375, 13.314836], abs=1e-6)


def _numpy_loess(xs, ys, x0, span):
    import numpy as np
    x, y = np.array(xs, float), np.array(ys, float)
    q = int(np.floor(span * len(x)))
    d = np.abs(x - x0)
    h = np.sort(d)[q - 1]
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    if (w > 0).sum() < 3:
        return None
    a = np.vstack([np.ones_like(x), x - x0, (x - x0) ** 2]).T
    coef = np.linalg.lstsq(a * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0]
    return coef[0]


def test_loess_matches_brute_force_per_group(spark):
    pts = [(True, 1990 + i, (i * 7) % 11 + i) for i in range(15)] + [(False, 1990 + i, -((i * 5) % 7)) for i in range(9)]
    df = spark.createDataFrame(pts, "sign boolean, year int, polarity bigint")
    got = trends.loess_trend(df, "year", "polarity", ["sign"], span=0.75, points=12).collect()
    assert len(got) == 24
    for r in got:
        xs = [p[1] for p in pts if p[0] == r["sign"]]
        ys = [p[2] for p in pts if p[0] == r["sign"]]
        expected = _numpy_loess(xs, ys, r["x"], 0.75)
        if expected is None:
            assert r["fitted"] is None
        else:
            assert r["fitted"] == pytest.approx(expected, abs=1e-6)


def test_loess_tiny_group_is_null(spark):
    df = spark.createDataFrame([(2000, 1), (2001, 2)], "year int, polarity bigint")
    rows = trends.loess_trend(df, "year", "polarity", points=4).collect()
    assert len(rows) == 4 and all(r["fitted"] is None for r in rows)
