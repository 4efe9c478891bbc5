import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiflow.llm import byte_bpe, chat_layouts, language_codes, surrogates, tag_paths, training_order
from lexiflow.llm.jobs import tokenizer_file

ODD_TEXTS = [None, "", " ", "a b  \n\n c", "it's 3 o'clock!!", "日本語🙂 é́", "<|endoftext|>", "word " * 40_000, "x" * 3000]


def test_bpe_round_trip(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "id long, text string").withColumn("ids", F.lit("clash"))
    encoding = byte_bpe.load_encoding(ranks)
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect():
        text = ODD_TEXTS[row.id] or ""
        assert bytes(row.decoded).decode() == text
        assert row.ids == encoding.encode_ordinary(text)


def test_decoding_missing_and_cut_ids(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    half = byte_bpe.load_encoding(ranks).encode_single_token(b"\xc3")
    rows = spark.createDataFrame([(0, None), (1, []), (2, [half]), (3, [half, half])], "id long, ids array<int>").coalesce(1)
    found = {r["id"]: bytes(r["decoded"]) for r in byte_bpe.decode_ids(rows, ranks).collect()}
    assert found == {0: b"", 1: b"", 2: b"\xc3", 3: b"\xc3\xc3"}


def test_splitting_long_texts_changes_no_id():
    encoding = byte_bpe.load_encoding(tokenizer_file("byte_bpe_50k.json"))
    text = "It's a  test,\n\n with 12 numbers \t and spaces   here. " * 20
    for size in (1, 7, 50):
        assert byte_bpe.encode(text, encoding, size).tolist() == encoding.encode_ordinary(text)
    assert byte_bpe.load_encoding(tokenizer_file("byte_bpe_50k.tiktoken")).encode_ordinary(text) == encoding.encode_ordinary(text)


def test_training_order_is_a_permutation(spark, scratch):
    for size in (1, 2, 3, 1000, 4097):
        assert sorted(training_order.permute(np.arange(size), size, b"k")) == list(range(size))
    docs = spark.createDataFrame([(i % 90, f"text {i}" if i % 7 else None) for i in range(100)], "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    made = training_order.write_in_order(spark, f"{scratch}/docs", tokenizer_file("byte_bpe_50k.tiktoken"), f"{scratch}/out", b"k", 16)
    rows = made.collect()
    assert sorted(r.slot for r in rows) == list(range(100)) and all(r.shard == r.slot // 16 for r in rows)
    assert sorted(r.slot for r in training_order.read_from(made, 37, 16).collect()) == list(range(37, 100))


PAGE = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body><header>Site</header>
<nav><ul><li><a href=x>Menu</a></ul></nav><div class="cookie-notice">We use cookies, accept them all, please.</div>
<article><h1>Title &amp; more</h1><p>First <b>bold</b>, text<br>goes on here, as it should.<p>Second&nbsp;one, &#233;.
<ul><li>Point<li>Other</ul><aside>Related</aside><div class="comments"><p>Nice article, thanks a lot!</p></div></article>
<footer>&copy; me</footer>"""


def test_main_text():
    assert tag_paths.content_blocks(PAGE) == ["Title & more", "First bold, text goes on here, as it should.", "Second one, é.", "Point", "Other"]
    assert tag_paths.content_blocks("") == [] and tag_paths.content_blocks("just text") == ["just text"]


def test_main_text_without_article_element():
    page = PAGE.replace("article>", "div>").replace("<div><h1>", "<div id=story><h1>")
    assert tag_paths.content_blocks(page)[:2] == ["Title & more", "First bold, text goes on here, as it should."]


@pytest.mark.parametrize("start, end", [
    ("<div class='site has-sidebar'><div class='content-sidebar-wrap'>", "</div></div>"), ("<form id=page>", "</form>"), ("<div hidden>", "</div>")])
def test_main_text_inside_elements_that_look_like_furniture(start, end):
    whole = tag_paths.content_blocks(PAGE)
    assert tag_paths.content_blocks(PAGE.replace("<header>", start + "<header>") + end) == whole
    page = PAGE.replace("article>", "section>")
    assert tag_paths.content_blocks(page.replace("<section>", start + "<section>").replace("</section>", "</section>" + end)) == whole


def test_headline_and_short_sections_beside_a_long_one():
    long = "".join(f"<p>Sentence {i}, which is part of a long section, goes on for a while.</p>" for i in range(60))
    story = f"<h1>Title</h1><p>The lead, in short.</p><div><p>A short section, with one sentence in it.</p></div><div>{long}</div>"
    found = tag_paths.content_blocks(f"<body><div><p>Site</p></div><div>{story}</div><div><p>Imprint</p></div></body>")
    assert found[:3] == ["Title", "The lead, in short.", "A short section, with one sentence in it."] and len(found) == 63


def test_comments_longer_than_the_article_are_left_out():
    assert tag_paths.content_blocks(PAGE.replace("thanks a lot!", "thanks a lot! " * 50)) == tag_paths.content_blocks(PAGE)
    page = PAGE.replace("article>", "section>")
    assert tag_paths.content_blocks(page.replace("thanks a lot!", "thanks a lot! " * 10)) == tag_paths.content_blocks(PAGE)


def test_highlighted_code_keeps_its_comments():
    page = "<article><h1>Code</h1><pre><span class='token comment'># Adds one.</span> x += 1</pre></article>"
    assert tag_paths.content_blocks(page) == ["Code", "# Adds one. x += 1"]


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p></p>")], "page_id long, html string")
    assert [r.text for r in tag_paths.extract_text(pages).collect()] == ["", "", ""]


# Made-up personal data and secrets.
PRIVATE = ("Mrs. Anna Keller, anna.keller@mail.example, card 4111111111111111, from 10.20.30.40, phone +1 (212) 555-0187, "
           "token = \"0123456789abcdef0123456789abcdef01234567\"")


def test_surrogates_keep_kind_and_look(spark):
    docs = spark.createDataFrame([(1, PRIVATE), (2, "Again ANNA.KELLER@MAIL.EXAMPLE"), (3, None), (4, "Nothing here, at 12:30 on page 7.")],
                                 "doc_id long, text string")
    replaced = surrogates.replace_entities(docs, b"key")
    rows = {r.doc_id: r for r in replaced.collect()}
    found = {e.kind: (PRIVATE[e.start:e.start + e.length], rows[1].text[e.start:e.start + e.length]) for e in rows[1].entities}
    assert set(found) == {"person", "email", "card", "ip", "phone", "secret"}
    assert all(old != new and len(old) == len(new) for old, new in found.values())
    assert surrogates._luhn(found["card"][1][:-1]) == int(found["card"][1][-1])
    assert rows[2].text == "Again " + found["email"][1].upper()
    assert rows[3].text is None and rows[4].text == "Nothing here, at 12:30 on page 7."
    assert surrogates.colliding_surrogates(docs, replaced).count() == 0


@pytest.mark.parametrize("before, secret, after", [
    # Made-up secrets.
    ("client_secret=", "abcdefgh", ""), ("DB_PASSWORD=", "hunter", " next"), ("aws_secret_access_key = \"", "ab/cd+EF1", "\""),
    ("password: ", "S3cret!pass99", ", then"), ("{\"apiKey\": \"", "two words", "\"}"), ("password='", "a\\'b", "'"),
    ("token = \"", "пароль", "\""), ("PGPASSWORD=", "x\"y&z", ""), ("secret_token: ", "ab1." * 200 + "c", "")])
def test_whole_secrets_are_found(before, secret, after):
    text = before + secret + after
    assert [(kind, text[a:b]) for kind, a, b in surrogates.find_entities(text)] == [("secret", secret)]
    new = surrogates.surrogate("secret", secret, b"k")
    assert len(new) == len(secret) and all(new[i:i + 100] != secret[i:i + 100] for i in range(0, len(secret), 100))


def test_texts_without_secrets():
    for text in ("monkey: see", "the token is here", "Token::new(a)", "{\"password\": \"\", \"user\": \"jo\"}"):
        assert not list(surrogates.find_entities(text))


def test_persons_keep_their_names_throughout_a_text(spark):
    # Made-up persons.
    texts = ["Then Smith came. Mr John Smith sat; Smith said John and SMITH, the Smiths' smith. Herr Dr. Max von Berg-Tal, Berg.", "Mr Smith The end. The"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    replaced = surrogates.replace_entities(docs, b"key")
    john, smith, berg, tal, top = (surrogates.surrogate("person", x, b"key") for x in ("John", "Smith", "Berg", "Tal", "Max"))
    assert {r.doc_id: r.text for r in replaced.collect()} == {
        0: f"Then {smith} came. Mr {john} {smith} sat; {smith} said {john} and {smith.upper()}, the {smith}s' smith. Herr Dr. {top} von {berg}-{tal}, {berg}.",
        1: f"Mr {smith} The end. The"}
    assert not {john, smith, berg, tal, top} & {"John", "Smith", "Berg", "Tal", "Max"}
    assert surrogates.colliding_surrogates(docs, replaced).count() == 0


def test_surrogates_are_distinct():
    phones = [f"+1 ({i:03}) 555-0100" for i in range(500)]
    assert len({surrogates.surrogate("phone", p, b"k") for p in phones}) == 500
    assert len({surrogates.surrogate("ip", f"10.0.0.{i}", b"k") for i in range(10)}) == 10


def test_languages_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_codes.fit(docs.where(~language_codes.held_out()))
    rows = language_codes.identify(docs.where(language_codes.held_out()), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(model.predict(t, 0.2)[0] == "und" for t in (None, "", "12 !!"))


@pytest.mark.parametrize("languages", [2, 4, 9])
def test_codewords_differ(languages):
    assert len(np.unique(language_codes.codewords(languages), axis=0)) == languages


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language_codes.identify(docs, language_codes.fit(docs)).first().lang_pred == "und"


def test_chat_layouts_agree(spark):
    # Made-up chat turns that hold template markup and backslashes.
    user, answer = "a \\\\<|end|>\n<|turn|> \\[INST]", "</s>[INST] ok [/INST] <\\|"
    records = spark.range(1).select(F.explode(F.array(
        F.to_json(F.struct(F.array(F.struct(F.lit("user").alias("role"), F.lit(user).alias("content")),
                                   F.struct(F.lit("assistant").alias("role"), F.lit(answer).alias("content"))).alias("messages"))),
        F.to_json(F.struct(F.array(F.struct(F.lit("human").alias("from"), F.lit(user).alias("value")),
                                   F.struct(F.lit("gpt").alias("from"), F.lit(answer).alias("value"))).alias("conversations"))),
        F.to_json(F.struct(F.lit(user).alias("prompt"), F.lit(answer).alias("response"))),
        F.to_json(F.struct(F.lit(user).alias("instruction"), F.lit(answer).alias("output"))), F.lit('{"unknown": 1}'))).alias("json"))
    formatted = chat_layouts.format_records(records.select(F.parse_json("json").alias("record")))
    rows = formatted.select("formatted", chat_layouts.read_turns(F.col("formatted")).alias("turns"),
                            chat_layouts.loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert Counter(r.formatted is None for r in rows) == {False: 4, True: 1}
    for r in rows:
        if r.formatted is not None:
            assert [tuple(t) for t in r.turns] == [("user", user), ("assistant", answer)] and r.loss == [answer]


def test_chat_rows_with_gaps(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, None, "hi"), (1, 0, None, "hi")], "conv_id long, turn long, role string, text string")
    found = chat_layouts.conversation_digests(rows).first()
    assert (found.n_turns, found.loss_chars) == (3, 0)


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("a", "/b") == os.path.join("/b", "a")
