"""The corpus jobs as users call them, on whole tables, against brute force."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantpulse.llm import boilerplate, contamination, neighbours, repeats, secrets, shards, similar
from plantpulse.llm.common import table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return {r.doc_id: r for r in table(spark, sf001, "documents").orderBy("doc_id").collect()}


def result(df) -> dict[int, tuple]:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_secrets(spark, sf01):  # the smallest table holds none
    forms = [(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
              r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8), ("(AKIA[A-Z0-9]+)", 16), ("([0-9a-f]+)", 32)]
    expected = {}
    for row in table(spark, sf01, "documents").collect():
        spans = [(m.start(), kind, m.end()) for kind, (form, least) in enumerate(forms)
                 for m in re.finditer(form, row.text or "") if len(m[1]) >= least]
        named = ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in sorted(spans))
        expected[row.doc_id] = (*(sum(k == kind for _, k, _ in spans) for kind in range(3)), sha(named))
    assert {k: v[:4] for k, v in result(secrets.document_secrets(spark, sf01)).items()} == expected
    assert any(sum(v[:3]) for v in expected.values())


def test_boilerplate(spark, sf001, documents):
    plain = lambda line: re.sub(r"\s+", " ", line, flags=re.ASCII).strip(" ").lower()
    sites = defaultdict(set)
    for row in documents.values():
        for line in (row.text or "").split("\n"):
            sites[plain(line)].add(row.source)
    common = {line for line, found in sites.items() if line and len(found - {None}) >= boilerplate.MIN_SITES}
    for key, (_, text, n_lines, n_removed) in result(boilerplate.clean_documents(spark, sf001)).items():
        lines = (documents[key].text or "").split("\n")
        kept = [line for line in lines if plain(line) not in common]
        assert (text, n_lines, n_removed) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_lines_near_the_threshold(spark):
    """Lines of 1 to 60 sites, each twice on every site: exactly those of the least number of sites or more count."""
    rows = [(n, site) for n in range(1, 61) for site in range(n)] * 2 + [(9, None)] * 5
    lines = spark.createDataFrame(rows, "line long, site long").withColumn("site", F.when(F.col("site").isNotNull(), F.xxhash64("site")))
    for least in (10, 40):
        assert sorted(r.line for r in boilerplate.boilerplate_lines(lines, least).collect()) == list(range(least, 61))


def test_repeats(spark, sf001, documents):
    seen, expected = set(), {}
    for key, row in documents.items():
        text = (row.text or "").encode()
        own, gone = [text[i:i + 50] for i in range(len(text) - 49)], bytearray(len(text))
        for i, string in enumerate(own):
            if string in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        expected[key] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), sha(kept))
    assert result(repeats.document_repeats(spark, sf001)) == expected


def test_neighbours(spark, sf001):
    rows = table(spark, sf001, "embeddings").select("vec_id", "embedding").orderBy("vec_id").toArrow()
    ids, x = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()).astype(float)
    true = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = np.where(ids == ids[i], -np.inf, x @ x[i])
        true[int(ids[i])] = [int(ids[j]) for j in np.lexsort((ids, -scores))[:20]]
    found = defaultdict(list)
    for r in neighbours.embedding_neighbours(spark, sf001).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(x[ids == r.query_id][0] @ x[ids == r.vec_id][0], abs=1e-12)
    assert found.keys() == true.keys() and all(len(found[q]) == 20 for q in true)
    assert sum(len({*found[q]} & {*true[q]}) for q in true) >= 0.9 * 20 * len(true)


def test_shards(spark, sf001, documents):
    rows = shards.shard_documents(spark, sf001).collect()
    for r in rows:
        text = (documents[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 16, zlib.crc32(text), "key") and r.grown_shard in (r.shard, 40)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(documents) and all(sorted(s) == list(range(len(s))) for s in slots.values()) and {*slots} <= {*range(40)}


def test_contamination(spark, sf001, documents):
    windows = defaultdict(set)
    for item in table(spark, sf001, "benchmark").collect():
        w = words(item.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item.item_id))
    sizes, expected = {len(w) for w in windows}, {}
    for key, row in documents.items():
        w, hit, items = words(row.text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[tuple(w[i:i + size])]
        expected[key] = len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)
    assert result(contamination.contaminated_documents(spark, sf001)) == expected


def test_pipeline(spark, sf001, documents):
    """Every stage keeps rows as they are; what remains has no near copies and no benchmark passages, and a place each."""
    docs, sizes = table(spark, sf001, "documents"), [len(documents)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.materialise(stage(spark, docs, sf001), "stage")
        assert after.columns == docs.columns, name
        assert all(r == documents[r.doc_id] for r in after.collect()), name
        sizes.append(after.count())
        docs = after
    assert sizes == sorted(sizes, reverse=True) and sizes[3] == sizes[4] > len(documents) / 3
    rows = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in rows.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert rows.count() == rows.select("shard", "slot").distinct().count() == sizes[-1]
    assert similar.similar_texts(rows).where("n_links > 0").isEmpty()
    assert contamination.find_contamination(rows, table(spark, sf001, "benchmark")).where("n_hit > 0").isEmpty()
