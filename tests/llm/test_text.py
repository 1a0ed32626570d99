"""Quality rules, personal data, BPE, packing and page text."""

import os
import random
import re
import time

import numpy as np
import tiktoken
from tablekeep.llm import bpe, packing, page_text, private_data, quality

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_quality_counts(docs, texts):
    for r in quality.quality_verdicts(docs).collect():
        w = re.findall(r"[^\x20\x09-\x0d]+", texts[r.doc_id])
        windows = list(zip(w, w[1:], w[2:]))
        if len(w) < 5000:
            covered = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)}
            assert r.m.n_repeat_words == len(covered)
            assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
        lines = [x for x in texts[r.doc_id].split("\n") if x.strip(" \t\r\v\f")]
        assert (r.m.n_words, r.m.word_chars, r.m.n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert r.kept == (not r.base_failed and r.failed_rule is None)


def test_passing_documents_keep_their_columns(docs, no_docs):
    assert quality.passing_documents(docs).columns == docs.columns
    assert quality.passing_documents(no_docs).count() == 0


def test_clean_texts_in_other_languages_and_capitals_pass(spark):
    english = "the river and the stone in a garden of paper is that lamp {} "
    texts = [("ru", "".join(f"река и камень в саду номер {i} " for i in range(12))), (None, "".join(f"ποτάμι και πέτρα {i} κήπος " for i in range(20))),
             ("en", "".join(english.format(i) for i in range(9)).upper()), ("en", "".join(f"qwe rty uio pas {i} " for i in range(20)))]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    assert {r.doc_id: r.failed_rule for r in quality.quality_verdicts(docs).collect()} == {0: None, 1: None, 2: None, 3: "stop_words"}


def test_private_data_is_found_and_masked(docs):
    # values made up for the test
    text = "Mail a.b@c.example.org, x@y; call +1 (499) 555-0100 or 4111 1111 1111 1111 (not 4111111111111112) at 10.0.0.7, 10.0.0.256."
    found = [(kind, text[a:b]) for kind, a, b in private_data.find_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (499) 555-0100")]
    assert private_data.masked(text).startswith("Mail [EMAIL], x@y; call [PHONE] or [CARD] (not")
    masked = private_data.mask_documents(docs)
    assert masked.columns == docs.columns
    assert all(not private_data.find_spans(r.text) for r in masked.collect())


def test_account_numbers_and_secrets_in_common_forms():
    # values made up for the test
    for text, want in (("IBAN of the account holder, as agreed by phone in May: DE89 3704 0044 0532 0130 00.", "[IBAN]."),
                       ("IBAN AT61 1904 3002 3457 3201 BIC ABCDEFGH", "IBAN [IBAN] BIC ABCDEFGH"), ("NO9386011117947", "[IBAN]"),
                       ("DE89370400440532013001", "DE89370400440532013001"), ("API_KEY=abcdefgh12345678", "API_KEY=[SECRET]"),
                       ('İ {"api_key": "abcdefgh12345678"}', 'İ {"api_key": "[SECRET]"}')):
        assert private_data.masked(text).endswith(want)


def test_private_data_in_very_long_runs():
    # values made up for the test
    assert private_data.find_spans("1.1.1." + "0" * 5000) == [("ip", 0, 5006)]
    assert private_data.find_spans("0" * 200_000 + "1.2.3") == []
    found = private_data.find_spans("1..2.3.4.5.6.7.8.300 1.1.1.999.1.2.3.4")
    assert found == [("ip", 3, 10), ("ip", 31, 38)]


def test_private_data_digests(docs, no_docs):
    got = private_data.span_digests(docs).collect()
    assert len(got) == docs.count() and sum(r.n_email for r in got) == 2 == sum(r.n_card for r in got)
    assert private_data.span_digests(no_docs).count() == 0


def test_tokens_equal_the_reference_library(spark, docs, texts):
    ranks = bpe.load_ranks(VOCABULARY)
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.encode_documents(docs, bpe.vocabulary_file(spark)).collect()
    assert len(got) == len(texts) and all(r.round_trip for r in got)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(texts[r.doc_id])


def test_decoding_in_pieces():
    encoder = bpe.Encoder(bpe.load_ranks(VOCABULARY))
    text = "漢字 🙂 naïve" * 20
    assert "".join(encoder.decode(encoder.encode(text), 1)) == text
    assert "".join(encoder.decode(encoder.encode("🙂")[:4])) == "�"


def test_packing_is_lossless_and_full(spark, docs, texts):
    encoder = bpe.Encoder(bpe.load_ranks(VOCABULARY))
    pieces = {}
    for row in packing.packed_documents(docs.coalesce(1), bpe.vocabulary_file(spark), 512).collect():
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == 512 and (ids[row.n_tokens:] == packing.PADDING).all()
        starts = [0, *row.segment_ends]
        assert row.position_resets == [s for s in starts if s < 512]
        for doc_id, piece, a, b in zip(row.doc_ids, row.piece_nos, starts, starts[1:]):
            pieces[doc_id, piece] = ids[a:b].astype("<u4").tobytes()
    for i, text in texts.items():
        whole = b"".join(pieces[k] for k in sorted(k for k in pieces if k[0] == i))
        assert "".join(encoder.decode(whole)) == text


def test_long_gaps_are_encoded_too(spark):
    docs = spark.createDataFrame([(1, "a" + "\n" * 1_000_000 + "b"), (2, None)], "doc_id long, text string")
    rows = packing.packed_documents(docs, bpe.vocabulary_file(spark), 4096).collect()
    ids = {p: np.frombuffer(r.ids, "<u2")[:r.n_tokens] for r in rows for p in r.piece_nos}
    encoder = bpe.Encoder(bpe.load_ranks(VOCABULARY))
    assert "".join(encoder.decode(np.concatenate([ids[p] for p in sorted(ids)]).astype("<u4").tobytes())) == "a" + "\n" * 1_000_000 + "b"


def test_best_fit():
    assert packing.best_fit([4, 3, 3, 2, 6], 6) == [[4], [0, 3], [1, 2]]
    chance = random.Random(4)
    lengths = [chance.randint(1, 50) for _ in range(800)]
    free, rows = [], []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):  # the fullest row with room, found by looking at all
        fits = [(space, i) for i, space in enumerate(free) if space >= lengths[piece]]
        if not fits:
            free.append(50)
            rows.append([])
        row = min(fits)[1] if fits else len(free) - 1
        free[row] -= lengths[piece]
        rows[row].append(piece)
    got = packing.best_fit(lengths, 50)
    weights = lambda packed: sorted(sum(lengths[i] for i in row) for row in packed)
    assert weights(got) == weights(rows) and sorted(i for row in got for i in row) == list(range(800))


PAGE = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><header>Site</header><nav><a href=x>Menu</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><header><h1>Stone &amp; {0}</h1></header><p>First <b>bold</b>,\n"
        " then<br>more {0}.<p>Second</p><div id=comments><p>Nice!</p></div></article><footer>&copy; us</footer></body></html>")


def test_page_text(spark):
    rows = [(i, f"https://h{i % 2}.example.org/{i}", PAGE.format("lamp" * i)) for i in range(6)]
    rows += [(6, None, None), (7, "no url", ""), (8, "https://one.example.org", "just text"), (8, "https://one.example.org", "just text")]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Stone & lamplamp\nFirst bold, then more lamplamp.\nSecond"
    assert (got[6], got[7], got[8]) == ("", "", "just text")


def page_texts(spark, pages):
    rows = [(i, f"https://{host}.example.org/{i}", page) for i, (host, page) in enumerate(pages)]
    got = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got)]


def test_page_text_keeps_what_surrounds_the_largest_part(spark):
    long = "stone lamp river " * 20
    pages = [("one", f"<html><body><nav>Menu</nav><article><h1>Title</h1><p>{long}</article></body></html>")]
    pages += [("tables", f"<html><body><div><h1>Title {i}</h1><p>Before</p><table><tr><td>{long}{i}</td></tr></table><p>After</p></div>"
               "</body></html>") for i in range(4)]
    got = page_texts(spark, pages)
    assert got == [f"Title\n{long.strip()}", *[f"Title {i}\nBefore\n{long}{i}\nAfter" for i in range(4)]]


def test_page_text_leaves_out_what_all_pages_of_a_host_say(spark):
    pages = [("site", f"<html><body><div class=top>Our little site</div><div><h1>Title {i}</h1><p>A longer text {i}</p></div></body></html>")
             for i in range(4)]
    pages += [("copies", "<html><body><div><h1>Title</h1></div><p>Equal text</p></body></html>")] * 4
    assert page_texts(spark, pages) == [*[f"Title {i}\nA longer text {i}" for i in range(4)], *["Title\nEqual text"] * 4]


def test_page_text_compares_whole_names():
    page = ("<body class='has-sidebar'><div class='widget page'><div class=promo>Buy</div><article class='post no-comments'>"
            "<header class='entry-header'><h1>Title</h1></header><p>Text</p><div class='comment-list'>Nice!</div></article></div>"
            "<div id=comments><article class=reply>Me too</article></div><div class='site-footer'>Us</div><div class='ad-2'>Ad</div></body>")
    assert page_text.article_text(page, []) == "Title\nText"
    assert page_text.article_text("<main class=search><article class='related'>Text</article></main>", []) == "Text"


def test_page_text_keeps_pages_in_forms_and_shared_headlines(spark):
    page = "<body><form id=aspnetForm><div class=menu>Menu</div><article><h1>Title</h1><p>Text</article><label>Name</label><button>Go</button></form></body>"
    assert page_text.article_text(page, []) == "Title\nText"
    assert page_text.article_text("<form><p>One<p>Two<p>Three</form><form><p>Subscribe</p><input></form>", []) == "One\nTwo\nThree"
    pages = [("daily", f"<html><body><div class=top>Our site</div><div><h1>Daily notes</h1><p>What happened on day {i}</p></div></body></html>") for i in range(5)]
    assert page_texts(spark, pages) == [f"Daily notes\nWhat happened on day {i}" for i in range(5)]


def test_page_text_of_broken_and_deep_markup():
    start = time.process_time()
    assert page_text.article_text("<p>Text</p>" + "<a " * 350_000, []).startswith("Text\n<a <a")
    for deep in ("<div>", "<div class=ad>", "<b>", "<form>", "<p><b><i>"):
        assert page_text.article_text("<main>" + deep * 50_000 + "Text" + "</u></div>" * 50_000, []) is not None
        assert page_text.page_tokens(deep * 50_000 + "Text")
    assert time.process_time() - start < 30


def test_empty_tables(spark, no_docs):
    vocabulary = bpe.vocabulary_file(spark)
    assert packing.packed_documents(no_docs, vocabulary).count() == bpe.encode_documents(no_docs, vocabulary).count() == 0
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
