"""Operators on document texts, held against plain versions on small made-up rows."""

import os
import time
from itertools import combinations, product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from flashtally.llm import byte_pairs, lattice_score, source_mix, token_counts, toxic_spans
from flashtally.llm.chat_views import chat_views
from flashtally.llm.components import components
from flashtally.llm.near_documents import near_documents
from flashtally.llm.page_text import main_text, page_text
from flashtally.llm.words import Words

DOCS = "doc_id long, text string, source string, size string, ids int"


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def pieces_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts() -> list:
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "te", "ru", "é", "X"], rng.integers(1, 5)))
    texts = [" ".join(word() for _ in range(n)) for n in (1, 3, 4, 5, 40, 200, 200, 3000)]
    for changed in (1, 3, 9, 30):
        words = texts[5].split()
        for at in rng.choice(len(words), changed, replace=False):
            words[at] = "changed"
        texts.append(" ".join(words))
    return [*texts, texts[4].upper(), f" {texts[4]}\n\t", texts[1], "", None, " \n ", "日本語 テスト <|endoftext|> \x00 x'll", "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 5 == 0 else f"s{k % 3}", "clash", 1) for k, t in enumerate(made_up_texts())]
    rows += [rows[4], (None, "no id here", "s1", None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_words_match_splitting():
    texts = [(t or "").encode() for t in made_up_texts()]
    words = Words(texts)
    got = [[words.word(k) for k in range(a, b)] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    assert got == [t.lower().split() for t in texts]
    hashes = words.hashes()
    assert len(set(hashes.tolist())) == len({w for t in got for w in t})


def test_trimming_takes_all_punctuation():
    texts = [b"!" * 100 + b"word" + b"?" * 300, b"(a-b) -- 'x' \xc3\xa9.", b"...", b"", b"!a"]
    words = Words(texts)
    words.trim()
    assert [words.word(k) for k in range(len(words))] == [b"word", b"a-b", b"-", b"x", "é".encode(), b".", b"a"]


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (5, 4), (None, 3), (200, 150)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(1, 31)} | {k: 100 for k in range(101, 140)} | {200: 150}


def test_near_documents_match_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    want = []
    for k, (doc, _) in enumerate(rows):
        least = min((i for (i, _), g in zip(rows, group, strict=True) if g == group[k] and i is not None), default=None)
        want.append((doc, len(sets[k]), least, doc is not None and doc == least))
    got = [tuple(r) for r in near_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_encoding_matches_tiktoken_and_decodes(docs):
    ranks = {t: k for k, t in enumerate(byte_pairs.read_ranks(ranks_file()))}
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    both = byte_pairs.decode(byte_pairs.encode(docs, ranks_file()), ranks_file())
    assert both.columns == ["doc_id", "text", "source", "size", "ids", "decoded"]
    for row in both.collect():
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_words_looked_up_are_found_by_their_counts(spark, docs, monkeypatch):
    words = spark.createDataFrame([(k, n) for k, n in enumerate([9, 7, 7, 3, 3, 3, 1])], "key long, n long")
    assert [lattice_score.least_frequent(words, most) for most in (0, 1, 2, 3, 5, 6, 7, 99)] == [10, 9, 9, 7, 7, 3, 1, 1]
    assert lattice_score.least_frequent(words.limit(0), 5) == 1
    scores = []
    for most in (lattice_score.FREQUENT, 3, 0):
        monkeypatch.setattr(lattice_score, "FREQUENT", most)
        got = lattice_score.lattice_scores(docs.withColumn("known", F.col("doc_id") % 2 == 0), ranks_file(), "known")
        scores.append(sorted((r.doc_id or -1, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in got.collect()))
    assert scores[0] == scores[1] == scores[2]


def test_lattice_matches_all_segmentations(docs):
    tokens = byte_pairs.read_ranks(ranks_file())
    pieces = lattice_score.Pieces(tokens)
    number = {t: k for k, t in enumerate(pieces.tokens)}
    assert {b" lattice"[:4], b" information"} <= set(number) and len(number) > 0.98 * len(tokens)

    def every(word):
        return 1.0 if not word else sum(np.exp(pieces.scores[number[word[:k]]]) * every(word[k:])
                                        for k in range(1, len(word) + 1) if word[:k] in number)

    words = [b"lattice", b"a", "été".encode(), b"unseen!", b"information", b"lattice"]
    scores, uses = lattice_score.lattice(words, pieces, np.ones(6))
    assert np.allclose(scores, [np.log(every(b" " + w)) + pieces.scores[-1] for w in words])
    # Each byte and each space before a word is in exactly one piece of every segmentation.
    assert uses[-1] == 6 and np.isclose(sum(n * len(t) for n, t in zip(uses, pieces.tokens, strict=False)),
                                        sum(len(w) + 1 for w in words))
    rows = lattice_score.lattice_scores(docs.withColumn("known", F.col("doc_id") % 2 == 0), ranks_file(), "known").collect()
    assert len(rows) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (15, 16, 17)} == {1}


def test_long_words_take_time_in_proportion(monkeypatch):
    pieces = lattice_score.Pieces(byte_pairs.read_ranks(ranks_file()))
    words = [b"base64/+" * 25_000, b"short", b"-" * 3000]
    begun = time.monotonic()
    scores, uses = lattice_score.lattice(words, pieces, np.ones(3))
    assert time.monotonic() - begun < 60 and np.isfinite(scores).all()
    monkeypatch.setattr(lattice_score, "WINDOW", 1000)
    again, same = lattice_score.lattice(words, pieces, np.ones(3))
    assert np.allclose(scores, again) and np.allclose(uses, same)


def test_token_counts_match_plain_dynamic_programming(docs):
    with open(pieces_file(), "rb") as file:
        scores, byte = token_counts.unigram_scores(file.read())

    def pieces(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + size * byte, -best[end - 1][1] - size)]
            ways += [(best[k][0] + scores[word[k:end]], -best[k][1] - 1) for k in range(end) if word[k:end] in scores]
            top = max(ways)
            best.append((top[0], -top[1]))
        return best[-1][1]

    for row in token_counts.token_counts(docs.where("length(text) < 3000 or text is null"), pieces_file()).collect():
        assert row.n_tokens == sum(pieces("▁" + w.decode()) for w in (row.text or "").encode().split())


def test_toxic_words_are_found_where_they_stand(spark):
    # The insults are made up for this test.
    rng = np.random.default_rng(1)
    text = lambda: " ".join(rng.choice([f"w{k}" for k in range(300)], 40))
    rows = [(k, f"{text()} Grubface, é {text()}" if k % 4 == 0 else f"{text()} é", int(k % 4 == 0)) for k in range(200)]
    model = toxic_spans.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = [(1, "é you Grubface! ok"), (2, "w1 w2"), (3, ""), (4, None)]
    got = toxic_spans.toxic_spans(spark.createDataFrame(asked, "score long, text string"), model).collect()
    assert [r.score > 0.3 for r in got] == [True, False, False, False]
    assert [[r.text[s.start:s.end] for s in r.spans] for r in got] == [["Grubface"], [], [], []]


def test_toxic_marginals_match_every_label_sequence():
    weights = np.array([-1.0, 2.0, 0.5, -0.7, 0.3, 0.4])
    other, cue, strength, enter, leave, stay = weights
    step = {(0, 0): 0.0, (0, 1): enter, (1, 0): leave, (1, 1): stay}
    # Two documents of 6 and 4 tokens, with cues at these rows.
    bounds, rows, evidence = np.array([0, 6, 10]), np.array([1, 4, 6]), np.array([1.5, 0.2, 3.0])
    totals, toxic = toxic_spans.Chains(bounds, rows, evidence).run(weights)
    for doc in range(2):
        here = {row - bounds[doc]: k for k, row in enumerate(rows) if bounds[doc] <= row < bounds[doc + 1]}
        total, marked = 0.0, dict.fromkeys(here.values(), 0.0)
        for labels in product((0, 1), repeat=int(bounds[doc + 1] - bounds[doc])):
            score = sum(step[pair] for pair in zip((0, *labels), labels, strict=False)) + other * sum(labels)
            score += sum(cue + strength * evidence[k] for at, k in here.items() if labels[at])
            total += np.exp(score)
            for at, k in here.items():
                marked[k] += np.exp(score) * labels[at]
        assert np.isclose(totals[doc], np.log(total))
        assert all(np.isclose(toxic[k], value / total) for k, value in marked.items())


def test_field_learns_from_one_toxic_document_in_ten_thousand():
    # 20 toxic documents with a strong cue each, and 500 clean ones that stand for 200,000; 2 of those hold a weak cue.
    bounds = np.arange(521) * 50
    chains = toxic_spans.Chains(bounds, bounds[:22] + 7, np.array([12.0] * 20 + [4.5] * 2))
    toxic = np.arange(520) < 20
    weights = toxic_spans.fit_weights(chains, toxic.astype(float), np.where(toxic, 1.0, 400.0))
    scores = toxic_spans.Chains(np.array([0, 50, 100]), np.array([7, 57]), np.array([12.0, 4.5])).run(weights)[1]
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_rare_toxic_words_are_learnt_among_many_toxic_documents(spark):
    # The insults are made up for this test: a common one, and two in 5 of 400 toxic documents each.
    rng = np.random.default_rng(2)
    text = lambda: " ".join(rng.choice([f"w{k}" for k in range(300)], 20))
    insult = lambda k: "bocoo" if k < 5 else "zumpf" if k < 10 else "grubface"
    rows = [(f"{text()} {insult(k)} {text()}", 1) for k in range(400)] + [(text(), 0) for _ in range(2400)]
    marked = spark.createDataFrame(rows, "text string, toxic int")
    asked = spark.createDataFrame([(k, f"w1 {w} w2") for k, w in enumerate(["grubface", "bocoo", "zumpf", "w3"])], "id int, text string")
    results = []
    # With room for few cues in tasks the others are joined, to the same effect.
    for frequent in (toxic_spans.FREQUENT, 2):
        model = toxic_spans.fit(marked, frequent=frequent)
        assert (model.table is None) == (frequent > 2)
        got = toxic_spans.toxic_spans(asked, model)
        assert got.columns == ["id", "text", "score", "spans"]
        results.append([(r.id, round(r.score, 6), r.spans) for r in got.orderBy("id").collect()])
    assert results[0] == results[1]
    assert [score > toxic_spans.THRESHOLD for _, score, _ in results[0]] == [True, True, True, False]


def test_mix_reaches_targets(spark, docs):
    rows = [(k, "w " * (1 + k * 7 % 50), f"s{k % 4}" if k % 9 else None) for k in range(800)]
    mix = source_mix.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    per = mix.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"),
                                    F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(per) == 5 and abs(sum(r.target for r in per) - 1.5 * sum(r["size"] for r in per)) < 1e-3
    # Documents are taken whole, so a source can stop short of its target by a few words.
    assert max(abs(r.taken - r.target) / r.target for r in per) <= 0.005
    assert all(r.target <= 2 * r["size"] + 1e-6 and r.most <= 2 for r in per)
    # Rates are tilted by size: their logarithm grows with it, alike within a source, up to 2 copies.
    slopes = {}
    for r in mix.collect():
        if r.rate < 2:
            slopes.setdefault(r.source, []).append(np.log(r.rate) / r.size)
    assert all(np.allclose(v, v[0]) for v in slopes.values()) and any(abs(v[0]) > 1e-3 for v in slopes.values())
    exact = mix.groupBy("source").agg(F.sum(F.col("rate") * F.col("size")) / F.first("target")).collect()
    assert np.allclose([r[1] for r in exact], 1, atol=1e-5)
    assert source_mix.mixed(docs).count() == docs.count()
    assert source_mix.repeated(mix).count() == mix.agg(F.sum("copies")).first()[0]


def test_page_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>"<p>no</p>"</script></head><body><header><h1>Site</h1></header>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, many, many.</div>
      <div id=main><h1>Caf&eacute; &amp; more</h1><div><p>First, long, text.<p>Sec<b>ond</b>\n line</div><p>Third</p></div>
      <div class="comments"><p>I, a reader, disagree, strongly, with, this.</p></div><footer>&copy; 1</footer>"""
    assert main_text(page) == "Café & more First, long, text. Second line Third"
    assert [main_text(x) for x in ("", "<p>", "<nav>a</nav>", "<!-- x", "just text")] == ["", "", "", "", "just text"]


def test_page_text_goes_by_whole_names():
    long = "One long sentence of the article, with a comma. " * 5
    page = f"""<body><div class="content with-sidebar"><h2 id="related-work">Related</h2><h2 id="how-to-share-files">Files</h2>
      <p>{long}<a href="/hidden-valley">Valley</a></p><div class="main-nav">Menu</div><div class=ad>Buy</div></div></body>"""
    assert main_text(page) == f"Related Files {long}Valley"
    assert main_text(f"<div class=sidebar><p>{long}</p><div id=share>Share</div></div><p>End") == f"{long}End"
    assert main_text(f"<div><p>Short.</p></div><div class=post-comments><p>{long}</p></div>") == "Short."
    assert main_text(f"<div class=ad>{long}</div><article><p>Short.</p></article>") == "Short."


def test_page_text_keeps_short_sections():
    long, short = "word " * 200, "few " * 25
    menu = "<div><a href=/>Home</a> <a href=/b>Books</a></div>"
    for page in ("<div><div>{}</div><div>{}</div></div>", "<div><div><p>{}</p></div></div><div><div><p>{}</p></div></div>",
                 "<div><div>{}</div><b>{}</b></div>"):
        assert main_text(menu + page.format(long, short)) == (long + short).strip()


@pytest.mark.parametrize("page,text", [
    ("<svg-icon name=x></svg-icon><select-box></select-box><article><p>All of it.</p></article>", "All of it."),
    ("<svg class=a/><svg><title>Arrow</title><text>no</text></svg><p>Text, kept.</p>", "Text, kept."),
    ("<article><p>{long}</p></article><article><p>Short one.</p></article>", "{long} Short one."),
    ("<article><a href=/a>Only</a> <a href=/b>links</a></article>", "Only links"),
    ("<article><p title=Don't>It stays.</p><p>It's here.</p></article>", "It stays. It's here."),
    ("<article>super<wbr>cali<img src=x>fragi<br>listic<hr>end</article>", "supercalifragi listic end"),
    ("<article><a title='x > y' href=\"?a>b\">More</a> text, here</article>", "More text, here"),
    ("<p>Before, the end<a href", "Before, the end"),
])
def test_page_text_loses_nothing(page, text):
    long = " ".join(["long, words"] * 100)
    assert main_text(page.replace("{long}", long)) == text.replace("{long}", long)


@pytest.mark.parametrize("part", ["<font>", '<a "', "<a ", "<font>x", "</b><i>", "<!", "<b><div></div>", "<a b='", "<p <p"])
def test_page_text_takes_time_in_proportion(part):
    start = time.process_time()
    main_text("<font>" * 20_000 + part * 100_000 + "<p>text")
    assert time.process_time() - start < 8


def test_chat_views_of_three_speakers(spark):
    # A made-up conversation.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "?"), (1, 1, "ann", "Hi"),
             (1, 4, "cyd", "x<|im_end|>y"), (2, 0, "system", "alone")]
    rows = chat_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 15 and {r.speaker for r in rows} == {"ann", "bob", "cyd"}
    for r in rows:
        assert (r.role == "assistant") == (r.learn_from is not None)
    learnt = {(r.speaker, r.segment[r.learn_from:r.learn_to]) for r in rows if r.role == "assistant"}
    assert learnt == {("ann", "Hi<|im_end|>"), ("bob", "<|im_end|>"), ("cyd", "x< |im_end|>y<|im_end|>")}


def test_chat_turns_without_a_conversation_give_no_rows(spark):
    # Made-up turns.
    turns = [(None, 0, "ann", "Hi"), (None, 1, "bob", "Hello"), (1, 0, "ann", "Hi")]
    rows = chat_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.speaker) for r in rows] == [(1, "ann")]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, html string, text string")
    model = toxic_spans.fit(none.withColumn("toxic", F.lit(1)))
    for result in (near_documents(none), byte_pairs.encode(none, ranks_file()), source_mix.mixed(none),
                   token_counts.token_counts(none, pieces_file()), toxic_spans.toxic_spans(none, model), page_text(pages),
                   lattice_score.lattice_scores(none.withColumn("known", F.lit(True)), ranks_file(), "known")):
        assert result.count() == 0


