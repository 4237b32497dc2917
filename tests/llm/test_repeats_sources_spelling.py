"""Repeated passages, source divergence and spelling variants against brute force. All texts are made up."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from shoreline.llm import source_audit, spelling_variants, substring_dedup


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def without_repeats(texts, window):
    words = [(t or "").split() for t in texts]
    starts = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    found = []
    for w in words:
        stays = [True] * len(w)
        for i in range(len(w) - window + 1):
            if starts[tuple(w[i : i + window])] > 1:
                stays[i : i + window] = [False] * window
        found.append((len(w), len(w) - sum(stays), " ".join(x for x, s in zip(w, stays) if s)))
    return found


@pytest.mark.parametrize("window", [35, 5])
def test_repeated_passages(spark, window):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(30)]
    passages = [draw.choices(words, k=60) for _ in range(3)]
    texts = []
    for i in range(90):
        inside = passages[i % 9 // 3][draw.randrange(10) : draw.randrange(40, 60)] if i % 3 == 0 else []
        texts.append(" ".join(draw.choices(words, k=draw.randrange(60)) + inside + draw.choices(words, k=20)))
    # Copies, a copy with more after it, repetition within a text, texts as long as the window or one shorter.
    texts += [texts[5], texts[5], texts[3] + " and more", None, "", "a " * 300, "a b " * 100, "x " * 35, "x " * 34]
    # Columns named like those that the operator uses or adds.
    docs = spark.createDataFrame([(i, t, "mine", -1) for i, t in enumerate(texts)], "id int, text string, digest string, n_words int").repartition(5)
    found = substring_dedup.without_repeats(docs, window)
    assert found.columns == ["id", "text", "digest", "n_words", "n_removed", "kept_text"]
    assert [(r.n_words, r.n_removed, r.kept_text) for r in sorted(found.collect())] == without_repeats(texts, window)
    assert substring_dedup.without_repeats(docs.limit(0)).count() == 0


def divergence(rows, least_texts=3, top=200):
    texts, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        sources[lang].add(source)
        uses[lang, source].update(terms)
        texts[lang].update(set(terms))
    found = []
    for lang, names in sources.items():
        kept = [t for t, n in texts[lang].items() if n >= least_texts]
        shares = lambda n: {t: 1 + 10**9 * (n[t] + 1) // (sum(n[k] for k in kept) + len(kept)) for t in kept}
        whole, own = shares(sum((uses[lang, s] for s in names), Counter())), {s: shares(uses[lang, s]) for s in names}
        differ = lambda p, q: (p - q) ** 2 // q
        for s in names:
            pairs = [(-sum(differ(own[s][t], own[o][t]) for t in kept), o.encode()) for o in names if o != s]
            terms = [(-differ(own[s][t], whole[t]), t.encode()) for t in kept if uses[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(items), 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [64, 2])
def test_source_divergence(spark, monkeypatch, block):
    monkeypatch.setattr(source_audit, "BLOCK", block)
    draw = random.Random(2)
    words = "Alpha alpha be ab abcdefgh abcdefghi abcdefghijklmnopq abcdefghijklmnopr É é 日本 x1y a-b Ωm".split() + [f"w{a}{b}" for a in "abcde" for b in "abcde"]
    rows = [
        (" ".join(draw.choices(words[draw.randrange(20) :], k=draw.randrange(60))), draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "c", None, "z"]))
        for _ in range(200)
    ]
    # A source without terms, a language without kept terms, one with a single source.
    rows += [(None, "en", "silent"), ("alone", "fr", "a"), ("other", "fr", "b"), ("", "es", "a")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    found = source_audit.source_divergence(docs, top=12).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, found.collect())) == divergence(rows, top=12)
    assert source_audit.source_divergence(docs.limit(0)).count() == 0


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(rows):
    uses = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower(run)
            h = zlib.crc32(f"{key}:{run}".encode())
            uses[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    words = {w: n for w, n in uses.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-words[x], x) for x in words if one_edit(w, x)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n else None for w, n in words.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("cell", [20_000, 20])
def test_spelling_variants(spark, cell):
    draw = random.Random(3)
    parts = ["ab", "re", "tion", "é", "Ó", "ing", "x", "a", "ss", "the"]
    usual = ["".join(draw.choices(parts, k=draw.randrange(2, 7))) for _ in range(120)]

    def typed():
        word = draw.choice(usual[: draw.randrange(1, len(usual))])
        at = draw.randrange(len(word))
        return draw.choice([word] * 6 + [word[:at] + word[at + 1 :], word[:at] + draw.choice("abéz") + word[at:], word[:at] + draw.choice("abéz") + word[at + 1 :]])

    rows = [(i, " ".join(typed() for _ in range(draw.randrange(200)))) for i in range(150)] + [(900, None), (901, ""), (902, "ab12cd"), (903, "z" * 300 + " " + ("z" * 299 + " ") * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = spelling_variants.spelling_variants(spelling_variants.word_counts(docs), cell=cell).collect()
    assert len(found) > 100 and set(map(tuple, found)) == variants(rows) and len(found) == len(variants(rows))
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(docs.limit(0))).count() == 0
