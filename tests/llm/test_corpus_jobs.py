"""The corpus jobs over whole folders of tables, against plain Python on small rows, and the pipeline."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoreline.llm import queries
from shoreline.llm.simhash import fingerprint

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
KEYS = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by id. The credentials among them are invented."""
    some = random.Random(5)
    body = " ".join(some.choices(["red", "Blue", "tree", "é", "house", "sky"], k=120))
    texts = {1: None, 2: "", 3: body, 4: body, 5: body + " end", 6: body + " END", 7: " ", 8: "x" * 300 + "a", 9: "x" * 300 + "b"}
    texts |= {10: "é password = 'hunter22' token:abc API_KEY=" + "0f" * 14, 11: "AKIA" + "Q7" * 9 + " AKIAQ " + "ab12" * 6}
    return texts | {i: " ".join(some.choices(words(body), k=some.randint(1, 60))) for i in range(12, 60)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    sources = ["a", "a", "a", "B", None]
    spark.createDataFrame([(i, t, "en", sources[i % 5], len(t or "")) for i, t in texts.items()], DOCS).write.parquet(f"{folder}/documents.parquet")
    pages = [(i, f"http://site/{i}", None if t is None else t * (1 + i % 3)) for i, t in texts.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def by_id(table, key="doc_id"):
    rows = table.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_groups(spark, folder, texts):
    found = by_id(queries.exact_duplicate_groups(spark, folder))
    for i, text in texts.items():
        same = [j for j, t in texts.items() if (t or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(found[i]) == (i, max(same), len(same), i == max(same), digest)


def test_secret_spans(spark, folder, texts):
    found = by_id(queries.secret_spans(spark, folder))
    for i, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(KEYS, text or "", re.I | re.A) if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        written = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
    assert found[10].n_assign == 2 and found[11].n_access == 1 and found[11].n_hex == 1


def test_archived_pages(spark, folder, texts):
    payloads = {i: ((t or "") * (1 + i % 3)).encode() for i, t in texts.items()}
    found = by_id(queries.archived_pages(spark, folder), "page_id")
    for i, payload in payloads.items():
        first = max(j for j, p in payloads.items() if p == payload) if len(payload) >= 1000 else i
        refers_to = None if first == i else first
        assert tuple(found[i])[:5] == (i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers_to else "response", refers_to)


def test_source_mix(spark, folder, texts):
    found = by_id(queries.source_mix(spark, folder))
    sizes, weights = {"B": 0, "a": 0, None: 0}, {"B": 5, "a": 2, None: 1}
    for i, text in texts.items():
        source = ["a", "a", "a", "B", None][i % 5]
        sizes[source] += len(words(text))
    left, open_, targets = 1.5 * sum(sizes.values()), dict(weights), {}
    while full := {s for s in open_ if left * open_[s] / sum(open_.values()) > 2 * sizes[s]}:
        targets |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ = {s: w for s, w in open_.items() if s not in full}
    targets |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for i, text in texts.items():
        source = ["a", "a", "a", "B", None][i % 5]
        assert (found[i].size, found[i].source_size) == (len(words(text)), sizes[source])
        assert found[i].target == pytest.approx(targets[source]) and 0 <= found[i].taken <= 2 * found[i].size
    assert found == by_id(queries.source_mix(spark, folder))


def test_near_duplicate_groups(spark, folder, texts):
    found = by_id(queries.near_duplicate_groups(spark, folder))
    prints, group = {i: fingerprint(t or "") for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, f"{prints[i]:016x}", group[i]) for i in texts}


def test_fingerprints_of_edited_texts(spark, folder, texts):
    found, ids = by_id(queries.sampled_fingerprints(spark, folder)), sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 4] + other[: len(text) // 4]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[3].fingerprint == found[4].fingerprint and found[3].near_next == 1


def test_pipeline_with_odd_rows(spark, data_dir, tmp_path):
    given, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    docs = spark.read.parquet(f"{given}/documents.parquet")
    odd = docs.limit(3).union(docs.limit(3)).withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    empty = docs.limit(2).withColumn("text", F.lit(None).cast("string")).withColumn("source", F.lit(None).cast("string"))
    docs.union(docs.limit(5)).union(odd).union(empty).withColumn("score", F.lit("own")).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{given}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    left = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = left.columns, [left.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = queries.stored(stage(spark, left, folder))
        sizes.append(left.count())
        assert left.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > sizes[0] / 2
    prints = [fingerprint(r.text or "") for r in left.select("text").collect()]
    assert len(set(prints)) == len(prints)
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.count() > 0 and encoded.where("n_tokens < 2 OR n_tokens * 4 != octet_length(piece_ids)").isEmpty()
