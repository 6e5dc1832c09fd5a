"""The text queries and the pipeline over whole tables, against counts made row by row."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from cohortspark.llm import queries as L
from cohortspark.llm.common import DOCUMENT_COLUMNS, read, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes: dict) -> dict:
    """Words a source should give: 150 % of all words, shared 3 : 1 : 2 in order of name, twice its own size at most."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, targets = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > 2 * sizes[s]}
        for s in full or open_:
            targets[s] = 2.0 * sizes[s] if full else share * weights[s]
        left -= sum(targets[s] for s in full)
        open_ -= full or open_
    return targets


@pytest.fixture(params=["small_dir", "odd_dir"])
def directory(request):
    return request.getfixturevalue(request.param)


def test_source_mix_reaches_its_targets(spark, directory):
    docs = read(spark, directory, "documents").collect()
    sizes, longest = Counter(), Counter()
    for d in docs:
        n = len(WORD.findall(d.text or ""))
        sizes[d.source] += n
        longest[d.source] = max(longest[d.source], n)
    found = L.source_mix(spark, directory).collect()
    assert Counter(r.doc_id for r in found) == Counter(d.doc_id for d in docs)
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    targets = plain_targets(sizes)
    assert {r.source: r.target for r in found} == pytest.approx(targets)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest[source]


def test_shards_hold_nearly_equal_bytes(spark, directory):
    texts = Counter((d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode()))
                    for d in read(spark, directory, "documents").collect())
    found = L.byte_shards(spark, directory).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == texts
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert set(shards) <= set(range(16))
    equal, longest = sum(r.size for r in found) / 16, max(r.size for r in found)
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert abs(sum(r.size for r in rows) - equal) <= longest


def toxic_by_words(spark, directory) -> tuple[set, set]:
    """Ids of toxic documents with a word that several toxic and no clean ones use, and ids of the clean ones.

    Some texts are labelled toxic without any such word; nothing in them tells.
    """
    rows = read(spark, directory, "documents").join(read(spark, directory, "labels"), "doc_id").collect()
    words = {r.doc_id: set(re.findall("[a-z]{3,}", (r.text or "").lower())) for r in rows}
    toxic, clean = ({r.doc_id for r in rows if r.toxic == t} for t in (1, 0))
    used = Counter(w for i in toxic for w in words[i])
    used_clean = set().union(*(words[i] for i in clean))
    telling = {w for w, n in used.items() if n >= 4 and w not in used_clean}
    return {i for i in toxic if words[i] & telling}, clean


def test_every_stage_does_its_work(spark, small_dir):
    docs, seen = read(spark, small_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        seen[name] = docs = stored(stage(spark, docs, small_dir), f"test-{name}")
        if name != "token_ids":
            assert tuple(docs.columns) == DOCUMENT_COLUMNS
    kept = {r.doc_id for r in seen["toxicity"].collect()}
    told, clean = toxic_by_words(spark, small_dir)
    assert told and not told & kept and clean <= kept
    single = [r.doc_id for r in seen["near_copies"].collect()]
    assert len(set(single)) == len(single) and set(single) <= kept
    assert sorted(r.doc_id for r in seen["personal_data"].collect()) == sorted(single)
    copies = Counter(r.doc_id for r in seen["source_mix"].collect())
    assert set(copies) <= set(single) and max(copies.values()) <= 2
    assert Counter(r.doc_id for r in seen["token_ids"].collect()) == copies
