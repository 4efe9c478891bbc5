import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiflow.functions import buckets, text


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_contractions_in_order(spark):
    cases = {
        "Won't": "Wo not", "c'mon": "c amon", "it's": "it", "they've": "they have",
        "won't": "will not", "can't": "can not", "DON'T": "DON'T", "we're": "we are",
        "you'll": "you will", "she'd": "she would", "isn’t": "isn’t",
    }
    for raw, expected in cases.items():
        assert _one(spark, text.expand_contractions, raw) == expected, raw


def test_clean_example(spark):
    assert _one(spark, text.clean_text, "Won't C'mon café") == "wo not c amon caf "


def test_strip_keeps_length_per_code_point(spark):
    raw = "a\U0001F600b café\r\n\tx"
    out = _one(spark, text.strip_special_chars, raw)
    assert out == "a b caf    x"
    assert len(out) == len(raw)


def test_null_and_empty(spark):
    assert _one(spark, text.clean_text, None) is None
    assert _one(spark, text.clean_text, "") == ""


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=string.printable + "éü’'😀ß́", max_size=60))
def test_cleaning_laws(spark, raw):
    df = spark.createDataFrame([(raw,)], "v string")
    row = df.select(text.clean_text("v").alias("c"), text.expand_contractions("v").alias("e")).first()
    cleaned = row["c"]
    assert set(cleaned) <= set(string.ascii_lowercase + string.digits + " ")
    assert len(cleaned) == len(row["e"])
    again = spark.createDataFrame([(cleaned,)], "v string").select(text.clean_text("v").alias("c")).first()["c"]
    assert again == cleaned


def test_decade_edges(spark):
    years = [1977, 1978, 1979, 1980, 1999, 2015, 2016, None]
    df = spark.createDataFrame([(y,) for y in years], "year int")
    got = [r["d"] for r in df.select(buckets.decade("year").alias("d")).collect()]
    assert got == [None, "1970s", "1970s", "1980s", "1990s", "2010s", None, None]


def test_chart_edges(spark):
    peaks = [None, 0, 1, 10, 11, 100, 101, 999]
    df = spark.createDataFrame([(p,) for p in peaks], "peak int")
    rows = df.select(buckets.chart_level("peak").alias("l"), buckets.charted("peak").alias("c")).collect()
    assert [r["l"] for r in rows] == ["Uncharted", "Uncharted", "Top 10", "Top 10", "Top 100", "Top 100",
                                      "Uncharted", "Uncharted"]
    assert all((r["c"] == "Charted") == (r["l"] != "Uncharted") for r in rows)


def _token_rows(spark, values, cleaned):
    from lexiflow.operators.tokens import tokenize

    df = spark.createDataFrame(list(enumerate(values)), "doc_id long, v string")
    source = df.select("doc_id", text.clean_text("v").alias("v")) if cleaned else df
    return sorted(tuple(r) for r in tokenize(source, "v", cleaned=cleaned).collect())


def test_raw_text_tokens_equal_cleaned_tokens(spark):
    # Made-up text.  The Kelvin sign and dotted capital I lower-case to ASCII letters, so
    # words must be found before lower-casing for the two paths to agree.
    values = ["Won't you DON'T it's 4ever", "Kelvin İstanbul cafés", "a\U0001F600b c",
              "", None, "I'm, we'd  they've\ttheir's", "WON'T can't Can't"]
    assert _token_rows(spark, values, cleaned=False) == _token_rows(spark, values, cleaned=True)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=string.printable + "éü’'😀ß́Kİ", max_size=40), max_size=4))
def test_raw_text_tokens_law(spark, values):
    assert _token_rows(spark, values, cleaned=False) == _token_rows(spark, values, cleaned=True)
