"""Shards, the source mixture and token record files."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import source_mixture, token_records
from starloom.llm.stratified_shards import assign_shards, shard_documents

SOURCES = ["a"] * 70 + ["b"] * 25 + [None] * 12 + ["c"]


def test_shards_are_even_and_hold_the_mixture(documents_of):
    docs = documents_of(*[f"text {i % 90}" for i in range(108)], source=SOURCES)
    rows = shard_documents(docs, 8).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    assert {len(s) for s in by_shard.values()} <= {13, 14} and set(by_shard) == set(range(8))
    for shard in by_shard.values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
        assert abs(sum(r.source == "a" for r in shard) - 70 / 8) < 2
    assert Counter(r.doc_id for r in rows) == Counter(range(108))
    assert rows[0].words == 1


def test_shards_of_few_and_no_rows(documents_of):
    assert sorted(r.slot for r in assign_shards(documents_of("a", "b").select("doc_id", "source"), 5).collect()) == [0, 0]
    assert shard_documents(documents_of(), 5).count() == 0


def test_shares_stop_at_twice_the_size():
    targets = source_mixture.share_out([100, 100, 1000, 0], [3, 1, 2, 3], 1800)
    assert targets[0] == targets[1] == 200 and targets[3] == 0
    assert sum(targets) == pytest.approx(1800)


def test_quotas_are_split_exactly():
    quotas = np.array([256, 0, 31, 700])
    dealt = source_mixture.split_quotas(quotas, 7, np.random.default_rng(1))
    assert dealt.shape == (7, 4) and (dealt.sum(0) == quotas).all()
    assert np.ptp(dealt.sum(1)) <= 3


def test_mix_comes_near_its_targets(documents_of):
    docs = documents_of(*["word " * (i % 9) for i in range(108)], source=SOURCES)
    report = source_mixture.mixture_report(docs, (3, 1, 2), 1.5, 6).collect()
    taken, target = Counter(), {}
    for r in report:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(report) == 108 and all(abs(taken[s] - t) <= 8 for s, t in target.items())
    mixed = source_mixture.mix_documents(docs, (3, 1, 2), 1.5, 6)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert copies == +Counter({r.doc_id: len([s for s in r.shards.split(",") if s]) for r in report})
    assert source_mixture.mixture_report(docs.limit(0), (3, 1, 2), 1.5, 6).count() == 0


TEXTS = ["Plain words, and more.", None, "", "Straße ÉTÉ don't 42 <|endoftext|>", "a\tb\n\nc　d", "é ́x", "long " * 9000]


def test_token_files_hold_what_the_tokenizer_gives(spark, documents_of, tmp_path):
    from tokenizers import Tokenizer
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents_of(*TEXTS, TEXTS[0], ids=[5, 3, -2, 9, 1, 7, 8, 5])
    files = token_records.write_token_records(docs, str(tmp_path / "out"), vocabulary, 1)
    found = sorted(tuple(r) for r in token_records.read_token_records(files).collect())
    start, expected = 0, []
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = [*Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    # The index leads to single records.
    path = files.where("documents > 0").first().path
    width, offsets = token_records.read_index(path)
    assert token_records.read_record(path, offsets[-1], width).ids[-1] == 1


def test_damaged_record_is_noticed(tmp_path):
    data = bytearray(token_records.frame(b"payload"))
    data[14] ^= 1
    (tmp_path / "x.rec").write_bytes(data)
    with pytest.raises(token_records.RecordError), open(tmp_path / "x.rec", "rb") as f:
        token_records.read_frame(f)
