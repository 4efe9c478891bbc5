import datetime as dt
import os
from lexiflow.sources import csv, schemas
from tests.rowcompare import differences


def test_corpus_csv_round_trip(spark, scratch):
    # Made-up rows with quotes, commas, line breaks, edge spaces, empty and NA values.
    rows = [
        (1, "  lead and trail  ", 'Say "hi", then\nleave', 1999, "A, B", 5, "NA", " 7",
         dt.datetime(2026, 1, 2, 3, 4, 5, 123456), "1990s", "Top 10", "Charted"),
        (2, "", None, None, "", None, None, "-", dt.datetime(2026, 5, 1), None, "Uncharted", "Uncharted"),
        (3, None, "x", 2000, None, 0, "12", None, dt.datetime(2026, 9, 30, 23, 59, 59, 999999), "2000s",
         "Uncharted", "Uncharted"),
    ]
    df = spark.createDataFrame(rows, schemas.CORPUS)
    csv.write_corpus_csv(df, f"{scratch}/out")
    back = csv.read_corpus_csv(spark, f"{scratch}/out")
    expected = [tuple(None if v == "NA" else v for v in r) for r in rows]
    assert not differences([tuple(r) for r in back.collect()], expected)
    header = next(f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv"))
    with open(f"{scratch}/out/{header}") as fh:
        assert fh.readline().strip() == ",".join(schemas.CORPUS_COLUMNS)


def test_raw_lyrics_export(spark, scratch):
    from lexiflow.operators.corpus import prepare_corpus

    # A made-up raw export: an unnamed row-number column, spaces and '&' in
    # headers, a quoted line break, doubled quotes and NA values.
    os.makedirs(f"{scratch}/raw")
    with open(f"{scratch}/raw/export.csv", "w") as fh:
        fh.write('"","text","artist","song","year","album","peak","US Pop","US R&B"\n')
        fh.write('"1","I won\'t cry,\nI ""can\'t"" cry","someone","Alpha","1979","First","2","3","NA"\n')
        fh.write('"2","Dark rain","someone","Beta","NA","NA","NA","NA","NA"\n')
        fh.write('"3","Dark rain","someone","Beta","NA","NA","NA","NA","NA"\n')
    raw = csv.read_raw_lyrics_csv(spark, f"{scratch}/raw")
    assert {"US.Pop", "US.R.B", "text", "song"} <= set(raw.columns)
    songs = csv.select_corpus(raw)
    assert songs.columns == schemas.SONG_COLUMNS
    rows = sorted(songs.collect(), key=lambda r: r["song"])
    assert len(rows) == 3 and len({r["doc_id"] for r in rows}) == 3
    alpha = rows[0]
    assert alpha["text"] == "I won't cry,\nI \"can't\" cry"
    assert (alpha["year"], alpha["peak"], alpha["us_pop"], alpha["us_rnb"]) == (1979, 2, "3", None)
    assert rows[1]["year"] is None and rows[1]["album"] is None and rows[1]["added_at"] is not None
    corpus = {r["song"]: r for r in prepare_corpus(songs).collect()}
    assert corpus["Alpha"]["lyrics"] == "i will not cry  i  can not  cry"
    assert (corpus["Alpha"]["decade"], corpus["Alpha"]["chart_level"]) == ("1970s", "Top 10")


def test_stored_exports(spark):
    # Made-up exports: quoted line breaks, doubled quotes, a backslash, columns in any order, CRLF, a header alone, a short record.
    files = [
        ("a.csv", 'peak,text,"Notes, misc",song,US R&B,year\n3,"one,\ntwo ""x"" \\",?, Alpha ,NA,1979\n"NA","",?,1999,7,soon\n'),
        ("b.csv", "song,text\r\nBeta,NA\r\nBeta,NA"),
        ("c.csv", "song,text\n"),
        ("d.csv", "song,text,year\nGamma\n"),
    ]
    df = spark.createDataFrame([(name, dt.datetime(2026, 1, 2), content) for name, content in files], schemas.RAW_LYRICS_CSV)
    got = csv.export_records(df)
    assert [f.dataType for f in got.select(*schemas.SONG_COLUMNS).schema] == [f.dataType for f in schemas.SONGS]
    rows = got.orderBy("file_name", "record").collect()
    assert [tuple(r)[:2] + tuple(r)[3:-1] for r in rows] == [
        ("a.csv", 1, 'one,\ntwo "x" \\', " Alpha ", 1979, None, 3, None, None),
        ("a.csv", 2, "", "1999", None, None, None, None, "7"),
        ("b.csv", 1, None, "Beta", None, None, None, None, None),
        ("b.csv", 2, None, "Beta", None, None, None, None, None),
        ("d.csv", 1, None, "Gamma", None, None, None, None, None),
    ]
    again = {r["record"]: r["doc_id"] for r in csv.export_records(df.where("file_name = 'a.csv'")).collect()}
    assert again == {r["record"]: r["doc_id"] for r in rows if r["file_name"] == "a.csv"}
    assert len({r["doc_id"] for r in rows}) == 5


def test_token_csv_round_trip(spark, scratch):
    # Made-up words with every character that CSV treats specially.
    words = ["plain", "", " edge ", "007", 'say "hi"', "a,b", "two\nlines", "NA", None, "back\\slash"]
    rows = [("s", "g", None if i % 3 == 0 else str(i), w) for i, w in enumerate(words)]
    csv.write_corpus_csv(spark.createDataFrame(rows, schemas.SOURCE_TOKENS), f"{scratch}/tokens")
    back = csv.read_token_csv(spark, f"{scratch}/tokens")
    assert not differences([tuple(r) for r in back.collect()], [r[:3] + (None if r[3] == "NA" else r[3],) for r in rows])
