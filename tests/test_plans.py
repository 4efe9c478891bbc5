"""Physical plan shapes the jobs rely on at scale: broadcast lookups, pruned scans, hash aggregates."""

import re

from lexiflow.operators import association
from lexiflow.plans import sentiment, songs


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_polarity_broadcasts_lookups_and_prunes_the_token_scan(spark, data_root, capsys):
    plan = _plan(sentiment.chart_level_polarity(spark, f"{data_root}/sf0.001"), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # Only the word and the grouping column are read from the written token table.
    assert "ReadSchema: struct<word:string,chart_level:string>" in plan


def test_vocabulary_count_uses_hash_aggregates_only(spark, data_root, capsys):
    plan = _plan(songs.lexical_diversity(spark, f"{data_root}/sf0.001"), capsys)
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_token_build_does_not_shuffle_tokens(spark, data_root, capsys):
    plan = _plan(songs.kept_token_table(spark, f"{data_root}/sf0.001"), capsys)
    assert "BroadcastHashJoin LeftAnti" in plan
    # The token rows are generated, filtered and anti-joined without an exchange;
    # the only exchange feeds the broadcast word list.
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan


def test_top_k_limits_each_partition_before_the_shuffle(spark, data_root, capsys):
    from lexiflow.plans import topics

    plan = _plan(topics.rank_documents_per_topic(spark, f"{data_root}/sf0.001"), capsys)
    # A topic holding most documents ships at most n rows per input partition.
    assert re.search(r"WindowGroupLimit.*?row_number\(\), 5, Partial", plan, re.S)


def test_companions_gather_the_words_of_songs_once(spark, capsys):
    tokens = spark.createDataFrame([(1, "happy"), (1, "day"), (1, "day"), (2, "day"), (3, None), (None, "happy"), (None, "sun")],
                                   "doc_id long, word string")
    totals = association.song_totals(tokens, ["happy", "ecstatic"])
    # Songs are counted on a flag per chosen word; a song without words and one without an id count too.
    assert "collect_set" not in _plan(totals, capsys)
    assert tuple(totals.first()) == (4, 2, 0)
    found = association.word_companions(tokens, ["happy", "ecstatic", "happy"]).collect()
    assert [(r["word"], r["companion"], r["songs"], r["rank"]) for r in found] == [("happy", "sun", 1, 1)]
