"""Reference SQL for the deterministic jobs, written for DuckDB.

Each constant states, over the input tables registered as views under their
own names (``songs``, ``stop_words``, ``custom_words``, ``lexicon``,
``source_tokens``, ``cover_files``), what the job of the same name returns.
The SQL is a plain single-machine restatement - latest version by
``row_number``, cleaning by nested ``replace`` - kept only to check the Spark
jobs against an independent engine.
"""

from lexiflow.functions.text import CONTRACTIONS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _expanded(col: str) -> str:
    out = col
    for old, new in CONTRACTIONS:
        out = f"replace({out}, {_quote(old)}, {_quote(new)})"
    return out


def _stripped(expr: str) -> str:
    return f"regexp_replace({expr}, '[^a-zA-Z0-9]', ' ', 'g')"


def _cleaned(col: str) -> str:
    return f"lower({_stripped(_expanded(col))})"


CURRENT_CTE = """
current AS (
  SELECT doc_id, text, song, year, album, peak, us_pop, us_rnb, added_at
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY added_at DESC) AS rn FROM songs)
  WHERE rn = 1)"""

CORPUS_CTE = CURRENT_CTE + f""",
corpus AS (
  SELECT doc_id, {_cleaned('text')} AS lyrics, song, year, album, peak, us_pop, us_rnb, added_at,
         CASE WHEN year BETWEEN 1978 AND 2015 THEN CAST(year - year % 10 AS VARCHAR) || 's' END AS decade,
         CASE WHEN peak BETWEEN 1 AND 10 THEN 'Top 10' WHEN peak BETWEEN 11 AND 100 THEN 'Top 100'
              ELSE 'Uncharted' END AS chart_level,
         CASE WHEN peak BETWEEN 1 AND 100 THEN 'Charted' ELSE 'Uncharted' END AS charted
  FROM current)"""

TOKENS_CTE = CORPUS_CTE + """,
word_lists AS (SELECT doc_id, regexp_extract_all(lyrics, '[a-z0-9]+') AS ws FROM corpus WHERE lyrics IS NOT NULL),
tokens AS (SELECT doc_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM word_lists)"""

KEPT_CTE = TOKENS_CTE + """,
kept AS (
  SELECT t.doc_id, t.pos, t.word, c.song, c.year, c.album, c.peak, c.us_pop, c.us_rnb,
         c.decade, c.chart_level, c.charted
  FROM tokens t JOIN corpus c USING (doc_id)
  WHERE length(t.word) >= 3
    AND t.word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
    AND t.word NOT IN (SELECT word FROM custom_words WHERE word IS NOT NULL))"""

NORM_CTE = """
norm AS (
  SELECT word,
         CASE WHEN lexicon = 'AFINN' THEN CASE WHEN score >= 0 THEN 'positive' WHEN score < 0 THEN 'negative' END
              ELSE sentiment END AS sentiment,
         lexicon, score
  FROM lexicon WHERE lexicon <> 'loughran'),
sized AS (
  SELECT n.word, n.sentiment, n.lexicon, s.word_in_lexicon
  FROM norm n JOIN (SELECT lexicon, count(DISTINCT word) AS word_in_lexicon FROM norm GROUP BY lexicon) s
  USING (lexicon))"""

BING_CTE = KEPT_CTE + """,
bing AS (SELECT k.*, l.sentiment FROM kept k JOIN lexicon l ON l.word = k.word AND l.lexicon = 'bing')"""

EMOTION_CTE = KEPT_CTE + """,
emotions AS (
  SELECT k.doc_id, k.pos, k.word, l.sentiment, k.decade, k.chart_level
  FROM kept k JOIN lexicon l ON l.word = k.word AND l.lexicon = 'nrc'
  WHERE l.sentiment IS NULL OR l.sentiment NOT IN ('positive', 'negative'))"""


def _polarity(by: str) -> str:
    return f"""
  SELECT {by}, negative, positive, positive - negative AS polarity,
         CASE WHEN positive + negative > 0 THEN positive / (positive + negative) * 100 END AS percent_positive
  FROM (SELECT {by},
               CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS negative,
               CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS positive
        FROM bing GROUP BY {by})"""


YEAR_POLARITY_CTE = BING_CTE + f""",
yearly AS ({_polarity('year')})"""

CORPUS_PREPARATION_SQL = f"WITH {CORPUS_CTE} SELECT * FROM corpus"

CORPUS_CSV_EXPORT_SQL = f"""WITH {CORPUS_CTE}
SELECT doc_id, nullif(lyrics, 'NA') AS lyrics, nullif(song, 'NA') AS song, year, nullif(album, 'NA') AS album,
       peak, nullif(us_pop, 'NA') AS us_pop, nullif(us_rnb, 'NA') AS us_rnb, added_at, decade, chart_level, charted
FROM corpus"""

CURRENT_SONG_VERSIONS_SQL = f"""WITH {CURRENT_CTE}
SELECT c.*, v.versions
FROM current c JOIN (SELECT doc_id, count(DISTINCT added_at) AS versions FROM songs GROUP BY doc_id) v USING (doc_id)"""

LYRICS_CLEANING_SQL = f"SELECT doc_id, added_at, {_cleaned('text')} AS lyrics FROM songs"
CONTRACTION_EXPANSION_SQL = f"SELECT doc_id, added_at, {_expanded('text')} AS expanded FROM songs"
SPECIAL_CHAR_STRIPPING_SQL = f"SELECT doc_id, added_at, {_stripped('text')} AS stripped FROM songs"

RELEASE_DECADE_SQL = f"WITH {CORPUS_CTE} SELECT doc_id, year, decade FROM corpus"
CHART_BUCKETS_SQL = f"WITH {CORPUS_CTE} SELECT doc_id, peak, chart_level, charted FROM corpus"
MISSING_DECADE_POLICY_SQL = f"WITH {CORPUS_CTE} SELECT doc_id, coalesce(decade, 'NONE') AS release FROM corpus"

LYRIC_TOKENS_SQL = f"WITH {TOKENS_CTE} SELECT doc_id, pos, word FROM tokens"
SHORT_WORD_REMOVAL_SQL = f"WITH {TOKENS_CTE} SELECT doc_id, pos, word FROM tokens WHERE length(word) >= 3"
STOP_WORD_REMOVAL_SQL = f"""WITH {TOKENS_CTE}
SELECT doc_id, pos, word FROM tokens WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)"""
LISTED_WORD_REMOVAL_SQL = f"""WITH {TOKENS_CTE}
SELECT doc_id, pos, word FROM tokens WHERE word NOT IN (SELECT word FROM custom_words WHERE word IS NOT NULL)"""
KEPT_TOKENS_SQL = f"WITH {KEPT_CTE} SELECT * FROM kept"

DECADE_CHART_COUNTS_SQL = f"""WITH {CORPUS_CTE}
SELECT decade, charted, count(*) AS n FROM corpus WHERE decade IS NOT NULL GROUP BY decade, charted"""

DECADE_CHART_NODES_SQL = f"""WITH {CORPUS_CTE},
edges AS (SELECT decade, charted, count(*) AS n FROM corpus WHERE decade IS NOT NULL GROUP BY decade, charted)
SELECT 'from' AS side, decade AS node, CAST(sum(n) AS BIGINT) AS total FROM edges GROUP BY decade
UNION ALL
SELECT 'to' AS side, charted AS node, CAST(sum(n) AS BIGINT) AS total FROM edges GROUP BY charted"""

LEXICAL_DIVERSITY_CTE = KEPT_CTE + """,
groups AS (SELECT song, coalesce(decade, 'NONE') AS Release, count(DISTINCT word) AS word_count
           FROM kept GROUP BY 1, 2),
statuses AS (SELECT DISTINCT song, coalesce(decade, 'NONE') AS Release, charted AS Charted FROM kept),
diversity AS (SELECT s.song, s.Release, s.Charted, g.word_count
              FROM statuses s JOIN groups g ON s.song IS NOT DISTINCT FROM g.song AND s.Release = g.Release)"""

LEXICAL_DIVERSITY_SQL = f"WITH {LEXICAL_DIVERSITY_CTE} SELECT * FROM diversity"
DIVERSITY_SUMMARY_SQL = f"""WITH {LEXICAL_DIVERSITY_CTE}
SELECT Release, Charted, count(*) AS n_songs, avg(word_count) AS mean_word_count FROM diversity GROUP BY 1, 2"""

LEXICON_NORMALIZATION_SQL = f"WITH {NORM_CTE} SELECT * FROM norm"
LEXICON_SIZE_SQL = f"WITH {NORM_CTE} SELECT * FROM sized"

_PROFILE_LABELS = ("positive", "negative", "anger", "anticipation", "disgust", "fear", "joy", "sadness",
                   "surprise", "trust")
LEXICON_PROFILE_SQL = f"""WITH {NORM_CTE}
SELECT lexicon, word_in_lexicon, """ + ",\n       ".join(
    f"nullif(count(DISTINCT word) FILTER (WHERE sentiment = '{lab}'), 0) AS {lab}" for lab in _PROFILE_LABELS
) + "\nFROM sized GROUP BY lexicon, word_in_lexicon"

LEXICON_LOOKUP_SQL = f"""WITH {NORM_CTE}
SELECT word, sentiment, lexicon, word_in_lexicon FROM sized WHERE word IN ('happy', 'ecstatic')"""

LEXICON_MATCH_COUNTS_SQL = f"""WITH {KEPT_CTE}, {NORM_CTE}
SELECT n.lexicon, count(DISTINCT k.word) AS word_count
FROM (SELECT DISTINCT word FROM kept) k JOIN norm n USING (word) GROUP BY n.lexicon"""

LEXICON_COVERAGE_SQL = f"""WITH {KEPT_CTE}, {NORM_CTE},
matches AS (SELECT n.lexicon, count(DISTINCT k.word) AS lex_match_words
            FROM (SELECT DISTINCT word FROM kept) k JOIN norm n USING (word) GROUP BY n.lexicon),
sizes AS (SELECT DISTINCT lexicon, word_in_lexicon FROM sized),
vocab AS (SELECT count(DISTINCT word) AS words_in_lyrics FROM kept)
SELECT m.lexicon, v.words_in_lyrics, s.word_in_lexicon, m.lex_match_words,
       CAST(sum(m.lex_match_words) OVER () AS BIGINT) AS total_match_words,
       m.lex_match_words / v.words_in_lyrics AS match_ratio
FROM matches m JOIN sizes s USING (lexicon) CROSS JOIN vocab v"""

WORD_FORMS_CTE = TOKENS_CTE + """,
forms AS (SELECT word AS myword, count(*) AS n FROM tokens WHERE regexp_matches(word, 'sex') GROUP BY word)"""

WORD_FORMS_SQL = f"WITH {WORD_FORMS_CTE} SELECT myword, n FROM forms ORDER BY n DESC, myword"
WORD_FORM_COVERAGE_SQL = f"""WITH {WORD_FORMS_CTE}, {NORM_CTE}
SELECT f.myword AS word, s.sentiment, s.lexicon, s.word_in_lexicon, f.n AS instance
FROM forms f LEFT JOIN sized s ON s.word = f.myword"""

SENTIMENT_TAGGING_SQL = f"""WITH {KEPT_CTE}, {NORM_CTE}
SELECT k.doc_id, k.pos, k.word, n.sentiment, n.lexicon FROM kept k JOIN norm n USING (word)"""

CHART_LEVEL_POLARITY_SQL = f"WITH {BING_CTE} {_polarity('chart_level')}"
YEAR_POLARITY_SQL = f"WITH {YEAR_POLARITY_CTE} SELECT *, polarity >= 0 AS non_negative FROM yearly"
SENTIMENT_COUNTS_SQL = f"WITH {BING_CTE} SELECT sentiment, chart_level, count(*) AS n FROM bing GROUP BY 1, 2"

EMOTION_TOKENS_SQL = f"WITH {EMOTION_CTE} SELECT * FROM emotions"
EMOTION_COUNTS_SQL = f"""WITH {EMOTION_CTE}
SELECT sentiment, n, CAST(row_number() OVER (ORDER BY n, sentiment) AS INTEGER) AS level
FROM (SELECT sentiment, count(*) AS n FROM emotions WHERE sentiment IS NOT NULL GROUP BY sentiment)"""
MOOD_BY_DECADE_SQL = f"""WITH {EMOTION_CTE}
SELECT sentiment, decade, count(*) AS n FROM emotions WHERE decade IS NOT NULL GROUP BY 1, 2"""
MOOD_DECADE_NODES_SQL = f"""WITH {EMOTION_CTE},
edges AS (SELECT sentiment, decade, count(*) AS n FROM emotions WHERE decade IS NOT NULL GROUP BY 1, 2)
SELECT 'from' AS side, sentiment AS node, CAST(sum(n) AS BIGINT) AS total FROM edges GROUP BY sentiment
UNION ALL
SELECT 'to' AS side, decade AS node, CAST(sum(n) AS BIGINT) AS total FROM edges GROUP BY decade"""

WORD_COMPANIONS_SQL = f"""WITH {KEPT_CTE},
held AS (SELECT DISTINCT doc_id, word FROM kept),
sizes AS (SELECT word, count(*)::DOUBLE AS songs FROM held GROUP BY word),
total AS (SELECT count(DISTINCT doc_id)::DOUBLE AS n FROM held),
cells AS (
  SELECT a.word, b.word AS companion, count(*)::DOUBLE AS o, any_value(x.songs) AS x, any_value(y.songs) AS y, any_value(n) AS n
  FROM held a JOIN held b ON a.doc_id = b.doc_id AND a.word <> b.word
  JOIN sizes x ON x.word = a.word JOIN sizes y ON y.word = b.word CROSS JOIN total
  WHERE a.word IN ('happy', 'ecstatic') GROUP BY 1, 2),
scored AS (
  SELECT *, 2 * (o * ln(o * n / (x * y))
                 + CASE WHEN x > o THEN (x - o) * ln((x - o) * n / (x * (n - y))) ELSE 0 END
                 + CASE WHEN y > o THEN (y - o) * ln((y - o) * n / ((n - x) * y)) ELSE 0 END
                 + CASE WHEN n - x - y + o > 0 THEN (n - x - y + o) * ln((n - x - y + o) * n / ((n - x) * (n - y))) ELSE 0 END) AS strength
  FROM cells WHERE o * n > x * y)
SELECT word, companion, CAST(o AS BIGINT) AS songs, strength,
       CAST(row_number() OVER (PARTITION BY word ORDER BY strength DESC, companion) AS INTEGER) AS rank
FROM scored QUALIFY rank <= 10"""

CORRELATED_WORDS_SQL = f"""WITH {KEPT_CTE},
held AS (SELECT DISTINCT doc_id, word FROM kept),
total AS (SELECT count(DISTINCT doc_id)::DOUBLE AS n FROM held),
often AS (SELECT word, count(*)::DOUBLE AS songs FROM held CROSS JOIN total GROUP BY word, n HAVING count(*) >= 20 AND count(*) < n),
pairs AS (
  SELECT a.word AS word_a, b.word AS word_b, count(*) AS songs, any_value(x.songs) AS x, any_value(y.songs) AS y, any_value(n) AS n
  FROM held a JOIN often x ON x.word = a.word JOIN held b ON a.doc_id = b.doc_id AND a.word < b.word JOIN often y ON y.word = b.word
  CROSS JOIN total GROUP BY 1, 2),
scored AS (SELECT word_a, word_b, songs, (n * songs - x * y) / sqrt(x * (n - x) * y * (n - y)) AS correlation FROM pairs)
SELECT * FROM scored WHERE correlation >= 0.1"""

WORD_TREND_BREAKS_SQL = f"""WITH {KEPT_CTE},
held AS (SELECT DISTINCT doc_id, year, word FROM kept WHERE year IS NOT NULL),
total AS (SELECT count(DISTINCT doc_id)::DOUBLE AS n FROM held),
years AS (SELECT DISTINCT year FROM held),
splits AS (SELECT y.year, count(*)::DOUBLE AS e FROM years y JOIN (SELECT DISTINCT doc_id, year FROM held) h ON h.year < y.year GROUP BY y.year),
used AS (SELECT word, year, count(*) AS songs FROM held GROUP BY ALL),
cells AS (
  SELECT u.word, s.year, n, e, sum(u.songs)::DOUBLE AS k, coalesce(sum(u.songs) FILTER (u.year < s.year), 0)::DOUBLE AS a
  FROM used u CROSS JOIN splits s CROSS JOIN total GROUP BY u.word, s.year, n, e),
scored AS (
  SELECT *, 2 * (CASE WHEN a > 0 THEN a * ln(a * n / (e * k)) ELSE 0 END
               + CASE WHEN e > a THEN (e - a) * ln((e - a) * n / (e * (n - k))) ELSE 0 END
               + CASE WHEN k > a THEN (k - a) * ln((k - a) * n / ((n - e) * k)) ELSE 0 END
               + CASE WHEN n - e - k + a > 0 THEN (n - e - k + a) * ln((n - e - k + a) * n / ((n - e) * (n - k))) ELSE 0 END) AS strength
  FROM cells),
best AS (SELECT *, max(strength) OVER (PARTITION BY word) AS most FROM scored)
SELECT word, year, k::BIGINT AS songs, a / e AS share_before, (k - a) / (n - e) AS share_from, strength
FROM best WHERE strength >= most * (1 - 1e-9) QUALIFY row_number() OVER (PARTITION BY word ORDER BY year) = 1"""

LYRICS_SEARCH_SQL = f"""WITH {TOKENS_CTE},
asked AS (
  SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word
  FROM (VALUES ('broken heart tonight'), ('river of golden tears'), ('never forget')) q(query)),
lengths AS (SELECT doc_id, count(*)::DOUBLE AS length FROM tokens GROUP BY doc_id),
totals AS (SELECT count(*) AS n, avg(length) AS mean FROM lengths),
counts AS (SELECT doc_id, word, count(*) AS t, count(*) OVER (PARTITION BY word) AS f FROM tokens GROUP BY doc_id, word),
scored AS (
  SELECT query, doc_id, sum(ln(1 + (n - f + 0.5) / (f + 0.5)) * 2.2 * t / (t + 1.2 * (0.25 + 0.75 * length / mean))) AS score
  FROM asked JOIN counts USING (word) JOIN lengths USING (doc_id) CROSS JOIN totals GROUP BY query, doc_id)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY CAST(format('{{:.8e}}', score) AS DOUBLE) DESC, doc_id) AS INTEGER) AS rank,
       doc_id, song, score
FROM scored JOIN current USING (doc_id) QUALIFY rank <= 10"""

#: Looks at every run of up to 13 words, so it is for small tables whose songs share no longer phrase.
REPEATED_PHRASES_SQL = f"""WITH {TOKENS_CTE},
lyrics AS (SELECT doc_id, list(word ORDER BY pos) AS ws FROM tokens GROUP BY doc_id),
runs AS (
  SELECT doc_id, start, n, array_to_string(ws[start:start + n - 1], ' ') AS phrase
  FROM lyrics, range(1, len(ws) - 2) s(start), range(3, 14) r(n) WHERE start + n - 1 <= len(ws)),
counts AS (SELECT phrase, n, count(DISTINCT doc_id) AS songs, count(*) AS occurrences FROM runs GROUP BY phrase, n HAVING count(DISTINCT doc_id) > 1),
longer AS (
  SELECT unnest([regexp_replace(phrase, '^[^ ]+ ', ''), regexp_replace(phrase, ' [^ ]+$', '')]) AS phrase, songs FROM counts WHERE n > 4)
SELECT phrase, CAST(n AS INTEGER) AS words, songs, occurrences FROM counts c
WHERE n >= 4 AND NOT EXISTS (SELECT 1 FROM longer l WHERE l.phrase = c.phrase AND l.songs = c.songs)"""

NEGATED_POLARITY_SQL = f"""WITH {BING_CTE},
flagged AS (
  SELECT b.chart_level, b.sentiment,
         EXISTS (SELECT 1 FROM tokens t WHERE t.doc_id = b.doc_id AND t.pos BETWEEN b.pos - 3 AND b.pos - 1
                 AND t.word IN ('not', 'no', 'never', 'without')) AS turned
  FROM bing b WHERE b.sentiment IN ('positive', 'negative')),
counted AS (
  SELECT chart_level, count(*) FILTER ((sentiment = 'negative') <> turned) AS negative,
         count(*) FILTER ((sentiment = 'positive') <> turned) AS positive, count(*) FILTER (turned) AS negated
  FROM flagged GROUP BY chart_level)
SELECT *, positive - negative AS polarity, positive / (positive + negative) * 100 AS percent_positive FROM counted"""

POLARITY_QUANTILES_SQL = f"""WITH {BING_CTE},
songs_polarity AS (
  SELECT doc_id, coalesce(decade, 'NONE') AS decade, count(*) FILTER (sentiment = 'positive') AS pos, count(*) FILTER (sentiment = 'negative') AS neg
  FROM bing GROUP BY ALL HAVING pos + neg > 0),
ordered AS (
  SELECT decade, pos / (pos + neg) * 100.0 AS value, row_number() OVER (PARTITION BY decade ORDER BY pos / (pos + neg)) AS i,
         count(*) OVER (PARTITION BY decade) AS n FROM songs_polarity)
SELECT decade, count(*) AS songs, min(value) AS lowest, min(value) FILTER (4 * i >= n) AS lower_quartile,
       min(value) FILTER (2 * i >= n) AS median, min(value) FILTER (4 * i >= 3 * n) AS upper_quartile, max(value) AS highest
FROM ordered GROUP BY decade"""

LINEAR_POLARITY_TREND_SQL = f"""WITH {YEAR_POLARITY_CTE},
fit AS (SELECT year, polarity,
               regr_slope(CAST(polarity AS DOUBLE), CAST(year AS DOUBLE)) OVER () AS slope,
               regr_intercept(CAST(polarity AS DOUBLE), CAST(year AS DOUBLE)) OVER () AS intercept
        FROM yearly WHERE year IS NOT NULL)
SELECT year, polarity, intercept + slope * year AS fitted, slope, intercept FROM fit"""

LOESS_POLARITY_TREND_SQL = f"""WITH {YEAR_POLARITY_CTE},
pts AS (SELECT polarity >= 0 AS g, CAST(year AS DOUBLE) AS x, CAST(polarity AS DOUBLE) AS y
        FROM yearly WHERE year IS NOT NULL),
grp AS (SELECT g, min(x) AS mn, max(x) AS mx, CAST(floor(0.75 * count(*)) AS INTEGER) AS q FROM pts GROUP BY g),
grid AS (SELECT g, CAST(j AS INTEGER) AS grid_index, mn + j * ((mx - mn) / 79.0) AS x0, q
         FROM grp, range(0, 80) t(j)),
pairs AS (SELECT grid.g, grid_index, x0, q, x, y, abs(x - x0) AS d FROM grid JOIN pts ON pts.g = grid.g),
ranked AS (SELECT *, row_number() OVER (PARTITION BY g, grid_index ORDER BY d, x) AS rk FROM pairs),
bands AS (SELECT *, max(CASE WHEN rk = q THEN d END) OVER (PARTITION BY g, grid_index) AS h FROM ranked),
weighted AS (SELECT g, grid_index, x0, y, (x - x0) / h AS u,
                    CASE WHEN d < h THEN pow(1 - pow(d / h, 3), 3) ELSE 0.0 END AS w FROM bands),
m AS (SELECT g, grid_index, any_value(x0) AS x, count(*) FILTER (WHERE w > 0) AS npos,
             sum(w * pow(u, 0)) AS s0, sum(w * pow(u, 1)) AS s1, sum(w * pow(u, 2)) AS s2,
             sum(w * pow(u, 3)) AS s3, sum(w * pow(u, 4)) AS s4,
             sum(w * pow(u, 0) * y) AS t0, sum(w * pow(u, 1) * y) AS t1, sum(w * pow(u, 2) * y) AS t2
      FROM weighted GROUP BY g, grid_index),
solved AS (SELECT g, grid_index, x, npos,
                  s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det,
                  t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2) AS det_a
           FROM m)
SELECT g AS non_negative, grid_index, x, CASE WHEN npos >= 3 AND det <> 0 THEN det_a / det END AS fitted
FROM solved"""

POLARITY_TREND_REPORT_SQL = YEAR_POLARITY_SQL

COVER_CATALOG_SQL = """
SELECT path, replace(regexp_replace(regexp_extract(path, '([^/]*/[^/]*)$', 1), '[^a-zA-Z]', ' ', 'g'), 'jpg', '')
       AS label
FROM cover_files"""

SOURCE_GENRE_COUNTS_SQL = "SELECT source, genre, count(*) AS n FROM source_tokens GROUP BY source, genre"
SOURCE_WORD_TOTALS_SQL = """
SELECT source, genre, CAST(sum(n) OVER (PARTITION BY source) AS BIGINT) AS word_count
FROM (SELECT source, genre, count(*) AS n FROM source_tokens GROUP BY source, genre)"""

COUNTS_CTE = """
counts AS (SELECT document, word, count(*) AS n FROM source_tokens
           WHERE document IS NOT NULL AND word IS NOT NULL AND word <> '' GROUP BY document, word)"""

DOC_TERM_COUNTS_SQL = f"WITH {COUNTS_CTE} SELECT * FROM counts"
DOCUMENT_TERM_MATRIX_SQL = f"""WITH {COUNTS_CTE},
vocab AS (SELECT word, CAST(row_number() OVER (ORDER BY sum(n) DESC, word) - 1 AS INTEGER) AS term_index
          FROM counts GROUP BY word)
SELECT c.document, v.term_index, c.word AS term, c.n FROM counts c JOIN vocab v USING (word)"""
DTM_SUMMARY_SQL = f"""WITH {COUNTS_CTE},
agg AS (SELECT count(DISTINCT document) AS documents, count(DISTINCT word) AS terms, count(*) AS non_sparse,
               max(length(word)) AS max_term_length FROM counts)
SELECT documents, terms, non_sparse, documents * terms - non_sparse AS sparse,
       (documents * terms - non_sparse) / (documents * terms) AS sparsity,
       CAST(max_term_length AS INTEGER) AS max_term_length
FROM agg"""
DTM_SLICE_SQL = f"""WITH {COUNTS_CTE}
SELECT document, word, n FROM counts ORDER BY n DESC, document, word LIMIT 1"""

#: Job name -> reference SQL.  Streaming jobs end equal to their batch jobs.
SOURCE_KEYWORDS_SQL = """
WITH words AS (SELECT source, word, count(*)::DOUBLE AS a FROM source_tokens WHERE word <> '' GROUP BY 1, 2),
cells AS (SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY source) AS c, sum(a) OVER () AS n FROM words),
scored AS (
  SELECT *, 2 * (a * ln(a * n / (c * (a + b))) + CASE WHEN b > 0 THEN b * ln(b * n / ((n - c) * (a + b))) ELSE 0 END) AS keyness
  FROM cells WHERE n > c AND a * (n - c) > b * c)
SELECT source, word, CAST(a AS BIGINT) AS occurrences, keyness,
       CAST(row_number() OVER (PARTITION BY source ORDER BY keyness DESC, word) AS INTEGER) AS rank
FROM scored QUALIFY rank <= 10"""


BY_JOB = {
    "corpus_preparation": CORPUS_PREPARATION_SQL,
    "corpus_csv_export": CORPUS_CSV_EXPORT_SQL,
    "current_song_versions": CURRENT_SONG_VERSIONS_SQL,
    "lyrics_cleaning": LYRICS_CLEANING_SQL,
    "contraction_expansion": CONTRACTION_EXPANSION_SQL,
    "special_char_stripping": SPECIAL_CHAR_STRIPPING_SQL,
    "release_decade": RELEASE_DECADE_SQL,
    "chart_buckets": CHART_BUCKETS_SQL,
    "missing_decade_policy": MISSING_DECADE_POLICY_SQL,
    "lyric_tokens": LYRIC_TOKENS_SQL,
    "short_word_removal": SHORT_WORD_REMOVAL_SQL,
    "stop_word_removal": STOP_WORD_REMOVAL_SQL,
    "listed_word_removal": LISTED_WORD_REMOVAL_SQL,
    "kept_tokens": KEPT_TOKENS_SQL,
    "decade_chart_counts": DECADE_CHART_COUNTS_SQL,
    "decade_chart_nodes": DECADE_CHART_NODES_SQL,
    "lexical_diversity": LEXICAL_DIVERSITY_SQL,
    "diversity_summary": DIVERSITY_SUMMARY_SQL,
    "lexicon_normalization": LEXICON_NORMALIZATION_SQL,
    "lexicon_size": LEXICON_SIZE_SQL,
    "lexicon_profile": LEXICON_PROFILE_SQL,
    "lexicon_lookup": LEXICON_LOOKUP_SQL,
    "lexicon_match_counts": LEXICON_MATCH_COUNTS_SQL,
    "lexicon_coverage": LEXICON_COVERAGE_SQL,
    "word_forms": WORD_FORMS_SQL,
    "word_form_coverage": WORD_FORM_COVERAGE_SQL,
    "sentiment_tagging": SENTIMENT_TAGGING_SQL,
    "chart_level_polarity": CHART_LEVEL_POLARITY_SQL,
    "year_polarity": YEAR_POLARITY_SQL,
    "sentiment_counts": SENTIMENT_COUNTS_SQL,
    "emotion_tokens": EMOTION_TOKENS_SQL,
    "emotion_counts": EMOTION_COUNTS_SQL,
    "mood_by_decade": MOOD_BY_DECADE_SQL,
    "mood_decade_nodes": MOOD_DECADE_NODES_SQL,
    "word_companions": WORD_COMPANIONS_SQL,
    "negated_polarity": NEGATED_POLARITY_SQL,
    "polarity_quantiles": POLARITY_QUANTILES_SQL,
    "linear_polarity_trend": LINEAR_POLARITY_TREND_SQL,
    "loess_polarity_trend": LOESS_POLARITY_TREND_SQL,
    "polarity_trend_report": POLARITY_TREND_REPORT_SQL,
    "streaming_current_songs": CURRENT_SONG_VERSIONS_SQL,
    "streaming_kept_tokens": KEPT_TOKENS_SQL,
    "streaming_chart_polarity": CHART_LEVEL_POLARITY_SQL,
    "streaming_emotion_counts": EMOTION_COUNTS_SQL,
    "streaming_decade_chart_counts": DECADE_CHART_COUNTS_SQL,
    "source_genre_counts": SOURCE_GENRE_COUNTS_SQL,
    "source_word_totals": SOURCE_WORD_TOTALS_SQL,
    "source_keywords": SOURCE_KEYWORDS_SQL,
    "doc_term_counts": DOC_TERM_COUNTS_SQL,
    "document_term_matrix": DOCUMENT_TERM_MATRIX_SQL,
    "dtm_summary": DTM_SUMMARY_SQL,
    "dtm_slice": DTM_SLICE_SQL,
}
