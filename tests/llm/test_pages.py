"""Page operators on small made-up pages."""

import hashlib
import time

import pytest

from tidewater.llm import archive, page_text, tokens, urls

ARTICLE = ("<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>"
           "<div class='ad'>Buy!</div><article><h1>Head &amp;amp; more</h1><p><b>First  \n line.<br><p>Second &eacute;.</p>"
           "<aside>See also</aside><div id='comments'><p>Nice!</p></div></article><form>Mail</form><footer>&copy; us</footer></body></html>")
PLAIN = "<body><div>Our site</div><div>{}</div><p>{}</p><div>All rights reserved</div>"


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://a.org/x/1", ARTICLE), (2, "http://a.org/x/2", ARTICLE), (3, "http://b.org/n/1", PLAIN.format("One", "story")),
            (4, "http://b.org/n/2", PLAIN.format("Another", "story here")), (5, "http://b.org/n/3", PLAIN.format("Third", "tale")),
            (6, None, None), (7, "no url", ""), (8, "http://c.org", "just <i>te</i>xt &lt;b&gt; <p"), (None, None, "<p>" + "long " * 50_000)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def test_main_text(pages):
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    article = "Head &amp; more\nFirst line.\nSecond é."
    assert got == {1: article, 2: article, 3: "One\nstory", 4: "Another\nstory here", 5: "Third\ntale", 6: "", 7: "",
                   8: "just text <b> <p", None: ("long " * 50_000).strip()}


@pytest.mark.parametrize("page, text", [
    ("<div class='no-sidebar'><div class=menu>Home</div><article>Short</article></div><p>Much more text than that", "Short\nMuch more text than that"),
    ("<form id=f><div id='with-header'><div class=nav>Home</div><p>The whole story</div></form>", "The whole story"),
    ("<main><div class='has-sidebar'><p>The whole story</p><aside>Ad</aside></div></main>", "The whole story"),
    ("<article>Post</article><div id=comments><article>A long reply to it</article></div>", "Post"),
    ("<article>The story</article><form>Mail</form><div class=sidebar><article>Teaser</article></div>", "The story"),
    ("<p>The whole story<div class=sidebar><aside><article>Teaser</article></aside></div>", "The whole story"),
])
def test_blocks_around_the_whole_text_are_kept(page, text):
    assert "\n".join(line for line, _ in page_text.text_lines(page)) == text


@pytest.mark.parametrize("page, lines", [
    ("<article><h1 class='page-header'>Title</h1><section id='related-work'>Others</section><div class='ad top'>Buy!</div></article>",
     ["Title", "Others"]),
    ("<p title=it's>One</p><p>Two</p>", ["One", "Two"]),
    ("<p title=\"a > b\" class = 'x>y'>One</p>", ["One"]),
    ("a < b <p>1<2", ["a < b", "1<2"]),
])
def test_tags_are_read_as_browsers_do(page, lines):
    assert [line for line, _ in page_text.text_lines(page)] == lines


@pytest.mark.parametrize("part", ["<a ", "<a x=\" ", "<div>", "<div></span>", "<! ", "<script ", "<b x='"])
def test_time_of_malformed_pages_grows_with_their_length(part):
    def seconds(length):
        start = time.process_time()
        page_text.text_lines(part * (length // len(part)))
        return time.process_time() - start

    assert seconds(2_000_000) < 20 * seconds(200_000) + 1


def test_pages_are_compared_with_the_nearest_of_their_host(spark):
    other = "<body><div>Shop</div><div>{}</div><p>{}</p><div>Terms</div>"
    rows = [(k, f"http://a.org/en/{k}/", PLAIN.format(f"Head {k}", f"story {k}")) for k in range(10, 30)]
    rows += [(k, f"http://a.org/shop/{k}?x=/", other.format(f"Head {k}", f"story {k}")) for k in range(30, 40)]
    rows += [(40, "http://b.org/only/one", PLAIN.format("Head 40", "story 40"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    want = {k: f"Head {k}\nstory {k}" for k in range(10, 40)} | {40: "Our site\nHead 40\nstory 40\nAll rights reserved"}
    for block in (200, 4):
        assert {r.page_id: r.text for r in page_text.extract_text(pages, block=block).collect()} == want


def test_copies_keep_their_text(spark):
    page = PLAIN.format("One", "story")
    rows = [(1, "http://a.org/825", page), (2, "http://a.org/825?page=2", page), (3, "http://a.org/826", page + "<p>More")]
    rows += [(10 + k, f"http://b.org/1?page={k}", page) for k in range(9)] + [(20, "http://b.org/2", PLAIN.format("Two", "tale"))]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    whole = "Our site\nOne\nstory\nAll rights reserved"
    want = {1: whole, 2: whole, 3: whole + "\nMore", 20: "Two\ntale"} | {10 + k: "One\nstory" for k in range(9)}
    assert {r.page_id: r.text for r in got} == want


def test_shared_lines_are_a_longest_common_subsequence():
    import random

    rng = random.Random(1)
    for _ in range(300):
        left, right = ([rng.choice("abcde") for _ in range(rng.randint(0, 12))] for _ in "12")
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = sorted(page_text.shared_lines(left, right))
        rest = iter(right)
        assert len(found) == best[-1][-1] and all(left[k] in rest for k in found)


def test_url_rules(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "example.org", "/en/1"), urls.Rule("block", "com", "/de/")]
    cases = {"http://Example.ORG/en/12?x": ("example.org/en/1", "block"), "https://www.example.org/en/2": ("org/", "allow"),
             "http://myexample.org/en/1": ("org/", "allow"), "http://x.org": (None, "allow"), "http://a.com/de/x#y": ("com/de/", "block"),
             "http://com/de": (None, "allow"), None: (None, "allow"), "a.com/de/": (None, "allow"), "x://y.com?/de/": (None, "allow")}
    rows = spark.createDataFrame([(u, 1) for u in cases], "url string, verdict int")
    assert {r.url: (r.rule, r.verdict) for r in urls.judge_urls(rows, rules).collect()} == cases
    with pytest.raises(ValueError):
        urls.judge_urls(rows, rules, most_rules=2)


def test_archive_gives_back_every_record(spark, tmp_path):
    big = "é" * 600
    rows = [(1, "http://a/1", big), (5, "http://a/5\r\nX: y", big), (3, None, big), (2, "u", "small"), (4, "u", "small"), (6, "u", None), (None, None, big),
            (7, "http://x/ÅWARC-Refers-To: <urn:page:9>", "made-up address that looks like a header line")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive.write_archive(pages, str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    records = archive.read_archive(spark, str(tmp_path / "a"))
    got = {r.page_id: tuple(r)[1:] for r in archive.describe_records(records).collect()}
    for i, _, html in rows:
        payload = (html or "").encode()
        revisit = html == big and i != 5
        assert got[i] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", 5 if revisit else None)
    whole = {r.page_id: bytes(r.record) for r in records.collect()}
    head, http, body = whole[5].split(b"\r\n\r\n", 2)
    assert body == big.encode() + b"\r\n\r\n" and b"WARC-Target-URI: http://a/5X: y\r\n" in head
    assert int(head.rsplit(b": ", 1)[1]) == len(http) + 4 + len(big.encode())


def test_damaged_payload_is_reported(spark, tmp_path):
    from pyspark.sql import functions as F

    archive.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), str(tmp_path / "a"))
    stored = spark.read.parquet(str(tmp_path / "a/payloads")).withColumn("payload", F.encode(F.lit("other"), "UTF-8")).collect()
    spark.createDataFrame(stored, "address string, payload binary").write.mode("overwrite").parquet(str(tmp_path / "a/payloads"))
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, str(tmp_path / "a")).collect()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_those_of_whole_texts(spark, docs, corpus, name):
    import os

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = {i: t or "" for i, t, _ in corpus} | {-1: "<|endoftext|>a <|startoftext|> b 12 34 it's e\u0301 \u0301x a\u00a0b" * 9}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(rows, path, batch_bytes=400).collect()}
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda t: len(model.encode(t))
    else:
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        count = lambda t: len(model.encode(t, add_special_tokens=False).ids)
    assert got == {i: (len(t.encode()), count(t)) for i, t in texts.items()}


def test_empty_page_tables(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.extract_text(none).collect() == [] and urls.judge_urls(none, []).collect() == []
    archive.write_archive(none, str(tmp_path / "a"))
    assert archive.describe_records(archive.read_archive(spark, str(tmp_path / "a"))).collect() == []
