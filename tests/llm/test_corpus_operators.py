"""Corpus operators against brute force, round trips and odd rows. All texts and keys are made up."""

import hashlib
import math
import os
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoreline.llm import edited_texts, exact_dedup, language_model, main_text, mixing, piece_encoding, quality, secrets, simhash, warc, weighted_sampling

# Nulls, empty texts, repeated rows, a repeated id, and columns that operators would like to add.
ROWS = [
    (1, "the cat sat on the mat", "a", "x"),
    (2, "the cat sat on the mat", "b", None),
    (3, "", "a", "x"),
    (4, None, None, "x"),
    (None, "no id here", "a", "x"),
    (5, "said once", None, "x"),
    (5, "said once", None, "x"),
    (6, "word " * 5000, "b", "x"),
]
SCHEMA = "doc_id long, text string, source string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exact_duplicates(docs):
    found = {(r.doc_id, r.text): r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found[1, ROWS[0][1]].keep_id == 2 and not found[1, ROWS[0][1]].kept and found[2, ROWS[0][1]].kept
    assert found[3, ""].keep_id == 4 and found[4, None].group_size == 2
    assert found[None, "no id here"].kept and found[None, "no id here"].group_size == 1
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 2, 4, 5, 6]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_texts_without_copies_stay_in_place(spark, docs):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were very many groups of copies
    try:
        left = exact_dedup.drop_exact_duplicates(docs)
        assert left.select("text").na.fill("").distinct().count() == left.count()
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_mixing_targets_by_filling_up(spark, docs):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    # a can take 20 of 315; b and null share the rest two to one.
    assert got == pytest.approx({"a": 20.0, "b": 295 * 2 / 3, None: 295 / 3})
    mixed = mixing.mix(docs, (5, 2, 1))
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs, (5, 2, 1)).collect()))
    assert mixing.mix(docs.limit(0), (5, 2, 1)).count() == 0


def test_simhash_groups_equal_brute_force(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(40)]
    prints = [c ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for c in centres for _ in range(8)] + [0, 0, 1]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(enumerate(signed)), "doc_id long, simhash long")
    label = list(range(len(prints)))
    for _ in prints:  # as often as the longest chain could need
        new = [min(label[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(prints))]
        if new == label:
            break
        label = new
    assert {r.doc_id: r.component_id for r in simhash.fingerprint_groups(table).collect()} == dict(enumerate(label))


def test_simhash_of_odd_rows(docs):
    found = simhash.near_duplicates(docs).collect()
    assert {r.component_id for r in found if not r.text} == {3} and all(r.simhash == 0 for r in found if not r.text)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_leave_one_text_of_every_group_whatever_the_ids(spark):
    texts = ["rain fell on the old harbour all night", "seven goats crossed the narrow bridge", "bread rises slowly in a cold kitchen"]
    rows = [(i, t) for i in (None, 7) for t in texts[:2]] + [(None, texts[2]), (None, texts[2])]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in left) == sorted([(texts[0], 7), (texts[1], 7), (texts[2], None)])
    left = simhash.drop_near_duplicates(spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string"))
    assert sorted(r.text for r in left.collect()) == sorted(texts)


def test_secrets_and_their_places():
    key = "aK3/dP9xQ2mZ7rT1vB8nL4wY6cF0"  # made up
    text = f"é password = none; token=abcdef; {key} and AKIA{'Z9' * 8} of {'0af' * 8}"
    kinds = [(secrets.KINDS[s.order], text[s.start : s.end]) for s in secrets.find_secrets(text)]
    assert kinds == [("assign", "token=abcdef"), ("random", key), ("access", "AKIA" + "Z9" * 8), ("hex", "0af" * 8)]
    assert secrets.find_secrets("Donaudampfschifffahrtsgesellschaftskapitän") == [] == secrets.find_secrets("")


def test_random_keys_of_every_alphabet():
    draw = random.Random(6)
    digits, lower, upper = string.digits, string.ascii_lowercase, string.ascii_uppercase
    base58 = "".join(c for c in digits + upper + lower if c not in "0OIl")
    alphabets = [digits + "ABCDEF", digits + lower, digits + upper, base58, digits + upper + lower, digits + upper + lower + "+/", digits + upper + lower + "-_"]
    for letters in alphabets:
        for length in (20, 32, 64, 128):
            keys = ["".join(draw.choices(letters, k=length)) for _ in range(200)]  # made up
            assert np.mean([secrets.randomness(k) >= secrets.LEVEL for k in keys]) > 0.96, (letters, length)
            # Some short keys happen to look like words.
            found = np.mean([secrets.random_runs(f"the key {k} opens it") == [(8, 8 + length)] for k in keys])
            assert found > (0.6 if length == 20 else 0.85 if length == 32 else 0.95), (letters, length, found)
    for text in ("/usr/local/lib/python3/site-packages/numpy/core", "getElementsByClassNameAndTagName2", "reports/2023/01/07/reports_0000000001"):
        assert secrets.random_runs(text) == []


def test_warc_round_trip(spark, tmp_path):
    long = "<p>ä WARC/1.1\r\n\r\n</p>" * 9000
    pages = [(1, "http://a.example/", long), (2, None, long), (3, "http://b.example/\r\nx: y", "short"), (4, "c", "short"), (5, "d", None), (None, "e", "f" * 2000)]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    found = {r.fields.get("page-id"): r for r in warc.read_pages(spark, str(tmp_path / "archive")).collect()}
    assert len(found) == 6 and all(r.complete for r in found.values())
    assert bytes(found["2"].payload).decode() == long and found["1"].fields["refers-to-page-id"] == "2"
    assert found["1"].payload_bytes == len(long.encode()) and found["1"].fields["warc-type"] == "revisit"
    assert found["3"].fields["warc-type"] == found["4"].fields["warc-type"] == "response" and bytes(found["5"].payload) == b""


def test_main_text_of_a_page():
    page = (
        "<title>T</title><nav><a href=x>Home</a></nav><article><h1>Cats &amp; dogs</h1><p>A  long\nparagraph about <b>cats</b>.<p>Short."
        "</article><div class='comments'><p>First!</div><footer>(c)</footer>"
    )
    assert main_text.main_text(page) == "Cats & dogs\nA long paragraph about cats.\nShort."
    assert main_text.main_text("") == "" == main_text.main_text("<script>var a = 1</script>")


def test_main_text_keeps_all_parts_of_a_plain_article():
    long = "A long paragraph about rivers, boats and the weather of the northern coast in early spring. " * 2
    page = (
        "<body><div><a href=/>Home</a></div><div><a href=/x>About</a></div>"
        f"<div class=story><h1>Coast</h1><p>{long}</p><ul><li>Salt</li><li>Rope</li></ul><p>{long}</p><table><tr><td>Mon</td><td>3</td></tr></table>"
        f"<blockquote>So it is.</blockquote><p>{long}</p><div class=share>Share it</div></div><div>(c) us</div>"
    )
    long = long.strip()
    assert main_text.main_text(page).split("\n") == ["Coast", long, "Salt", "Rope", long, "Mon", "3", "So it is.", long]
    quoting = f"<body><div><a href=/>Home</a></div><div><p>They said:</p><blockquote>{long}</blockquote><p>It rained.</p></div>"
    assert main_text.main_text(quoting).split("\n") == ["They said:", long, "It rained."]


@pytest.mark.parametrize(
    "around",
    [
        "<form id=aspnetForm>{}</form>",
        '<div class="content-sidebar-wrap">{}<div class="sidebar">Tags</div></div>',
        '<div class="site has-sidebar">{}</div>',
        '<div class="elementor-widget elementor-widget-text">{}</div>',
    ],
)
def test_main_text_inside_a_wrapper(around):
    long = "The ferry was late again, and those who waited on the pier told each other about earlier winters."
    page = f"<nav>Menu</nav>{around.format(f'<article><h1>Ferry</h1><p>{long}</p><p>So it goes.</p></article>')}<div class=comments><p>{long * 9}</p></div>"
    assert main_text.main_text(page) == f"Ferry\n{long}\nSo it goes."
    plain = f"<nav>Menu</nav>{around.format(f'<p>{long}</p><p>{long}</p>')}<form>Name <input> Send</form><div class='post-comments'>{long * 9}</div>"
    assert main_text.main_text(plain) == f"{long}\n{long}"


def test_pages_without_an_article_stay_empty():
    assert main_text.main_text("<nav>Menu</nav><form>Name <input> Password <input></form><div class='cookie-banner'>We use cookies.</div>") == ""


def test_pieces_equal_the_library():
    encoder = piece_encoding.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(1)
    parts = [" ", "  ", "▁", "a", "th", "e", "ing", "\n", "é", "漢", "\x00", "🙂", "123", "</s>", "<0x0A>", "!!"]
    for text in ["", " " * 300, "abcth" * 3000, *("".join(draw.choices(parts, k=draw.randrange(15))) for _ in range(3000))]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text, add_bos=True, add_eos=True)


def test_language_model_against_direct_counts(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["the", "The", "cat", "sat", "mat", f"w{i}"], k=20)) for i in range(200)] + ["", None]
    train, rest = texts[:150], texts[150:]
    model = language_model.fit(spark.createDataFrame([(t,) for t in train], "text string"))
    counts = {}
    for t in train:
        for token in language_model.tokens(t):
            counts[token] = counts.get(token, 0) + 1
    total, words = sum(counts.values()), len(counts)
    scored = language_model.score_texts(spark.createDataFrame(list(enumerate(rest)), "score long, text string").withColumnRenamed("score", "id"), model)
    for r in scored.collect():
        own = language_model.tokens(rest[r.id] or "")
        assert r.base_score == pytest.approx(sum(math.log10((counts.get(t, 0) + 1) / (total + words + 1)) for t in own))
        assert r.n_tokens == len(own) and r.n_known == sum(t in counts for t in own) and r.score < 0


def test_quality_tells_new_texts_apart():
    draw = random.Random(2)
    plain = lambda n: [" ".join(draw.choices("river house green walking under morning letter paper".split(), k=80)) for _ in range(n)]
    shout = lambda n: [" ".join(w.upper() + "!!" for w in t.split()) for t in plain(n)]
    model = quality.train(plain(60), shout(60), 0.5)
    assert (model.score(plain(20)) > 0.5).all() and (model.score(shout(20)) < 0.5).all()
    assert len(model.score([""])) == 1 and len(quality.train([], [], 0.0).score(["x"])) == 1


def test_labels_of_other_documents_have_no_influence(spark):
    draw = random.Random(3)
    words = ("river house green walking under morning".split(), "BUY!! NOW!! FREE!! CASH!! WIN!!".split())
    docs = spark.createDataFrame([(i, " ".join(draw.choices(words[i % 2], k=60))) for i in range(80)], "doc_id long, text string")
    labels = [(i, 1 - i % 2) for i in range(40)]
    held_out = [[(i, flip) for i in range(40, 80)] for flip in (0, 1)]
    models = [quality.fit(docs.where("doc_id < 40"), spark.createDataFrame(labels + rest, "doc_id long, quality int")) for rest in held_out]
    assert models[0] == models[1] and models[0].score(["river house " * 20])[0] > 0.5


def test_quality_of_long_texts_is_that_of_short_ones():
    draw = random.Random(8)
    # Two kinds of invented words: each kind's texts share a vocabulary that a dictionary can hold.
    words = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(1500)] for _ in range(2)]
    text = lambda kind, n: " ".join(draw.choices(words[kind], k=n))
    model = quality.train([text(0, 110) for _ in range(200)], [text(1, 110) for _ in range(200)], 0.5)
    for kind in (0, 1):
        short = quality._features([text(kind, 110) for _ in range(50)], model.good, model.bad).mean(0)
        long = quality._features([text(kind, 60_000)], model.good, model.bad)[0]
        assert long == pytest.approx(short, rel=0.15)
        assert (model.score([text(kind, 60_000)])[0] > 0.5) == (kind == 0)


def test_fingerprints_estimate_similarity(spark, docs):
    prints = weighted_sampling.with_fingerprint(docs).collect()
    assert len(prints) == len(ROWS) and len({tuple(r.fingerprint) for r in prints if not r.text}) == 1
    draw = random.Random(4)
    texts = [" ".join(f"w{draw.randrange(10**9)}" for _ in range(100)) for _ in range(150)]
    rows = edited_texts.edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        own, after = texts[r.doc_id], texts[(r.doc_id + 1) % len(texts)]
        cut = len(own) // 4
        assert r.edited_sha256 == hashlib.sha256((own[: len(own) - cut] + after[:cut]).encode()).hexdigest()
    # Three quarters of the words stay: 75 of 125 or so are shared.
    assert np.mean([r.near_edited for r in rows]) == pytest.approx(0.6, abs=0.06) and np.mean([r.near_next for r in rows]) < 0.02
    assert edited_texts.edited_fingerprints(docs).count() == len(ROWS)
    assert edited_texts.edited_fingerprints(docs.limit(0)).count() == 0


def test_fingerprints_weigh_words_by_their_counts(spark):
    draw = random.Random(5)
    rows = []
    for pair in range(150):
        words = [f"w{draw.randrange(10**9)}" for _ in range(20)]
        rows += [(2 * pair, " ".join(words * 6)), (2 * pair + 1, " ".join(words * 3))]
    found = {r.doc_id: r.fingerprint for r in weighted_sampling.with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # The smaller counts sum up to half of the larger ones.
    assert np.mean([np.equal(found[i], found[i + 1]).mean() for i in range(0, 300, 2)]) == pytest.approx(0.5, abs=0.05)
