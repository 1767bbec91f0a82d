"""Whitening, ranked search and stored tokens against brute force. All rows are made up for the tests."""

import glob
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm import lexical_search, token_store, whitening
from wattline.llm.queries import WORD_VOCABULARY, vocabulary_path

VECTORS = "vec_id long, embedding array<float>, label int, deviation string, n int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    made = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 0.2 + 3
    rows = [(i, [float(np.float32(c)) for c in v], 1, "d", 2) for i, v in enumerate(made)]
    odd = [(None, rows[5][1]), (7, rows[7][1]), (900, None), (901, []), (902, [1.0, 2.0]), (903, [math.nan] * 12),
           (904, [None] + [0.5] * 11), (905, [math.inf] * 12), (906, [1e30] * 12)]
    return spark.createDataFrame(rows + [(*r, None, None, None) for r in odd], VECTORS)


def test_whitening_equals_numpy(vectors):
    used = [r for r in vectors.collect() if r.vec_id is None or r.vec_id < 900]
    x = np.floor(np.array([r.embedding for r in used]) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    rows = whitening.whitened_components(vectors).collect()
    assert len(rows) == 8 * n and {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    deviations = Counter(int(((n * v - sums) ** 2).sum()) for v in x)
    for k in range(8):
        own = [r for r in rows if r.component == k + 1]
        assert Counter(int(r.deviation) for r in own) == deviations
        expected = {r.vec_id: w for r, w in zip(used, (x - sums / n) @ components[:, -1 - k] / values[-1 - k] ** 0.5, strict=True)}
        found = {r.vec_id: r.whitened for r in own}
        sign = np.sign(expected[0] * found[0])
        assert all(abs(found[i] * sign - expected[i]) < 1e-8 for i in expected)
        assert own[0].explained == pytest.approx(values[-1 - k] / values.sum())


def test_whitening_of_few_and_large_vectors(spark, vectors):
    assert whitening.whitened_components(vectors.limit(0)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened_components(same).count() == 0
    large = spark.createDataFrame([(i, [1e9 * i, 1.0 + i % 2]) for i in range(5)], "vec_id long, embedding array<double>")
    fitted = whitening.fit_whitening(large)
    assert fitted.variances[0] == pytest.approx(2e18 * 1024 ** 2)
    assert whitening.whitened_components(large).count() == 5  # the second component is lost in rounding


def brute_search(documents, items, most=10):
    split = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                       for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = [(r.doc_id, Counter(split(r.text))) for r in documents]
    held = [(i, c, c.total()) for i, c in held if c]
    count, total = len(held), sum(n for _, _, n in held)
    frequency = Counter(t for _, c, _ in held for t in c)
    out = []
    for item in set(items):
        scores = []
        for i, c, n in held:
            m = 100 - 75 + (75 * n * count) // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[t] + 1)))
                        * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t in split(item[1]) if c[t])
            scores.append((-score, i is None, i))
        out += [(item[0], rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=str_last)[:most], 1) if s]
    return sorted(out, key=str)


def str_last(score):
    return score[0], score[1], score[2] or 0


@pytest.mark.parametrize("block", [4_000_000, 50])
def test_search_equals_brute_force(spark, odd_documents, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{min(int(z), 300)}" for z in rng.zipf(1.3, rng.integers(1, 60))) for _ in range(500)]
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts + texts[:40])], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").unionByName(made)
    items = [(i, t) for i, t in enumerate(texts[::50])] + [(50, None), (51, ""), (52, "The FOX, the fox! é w1"), (52, "w5 w6"),
                                                          (53, "nowhere-found"), (53, "nowhere-found"), (None, "w7 w9")]
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    for most in (10, 3):
        found = lexical_search.search(documents, queries, most).collect()
        assert sorted(map(tuple, found), key=str) == brute_search(documents.collect(), items, most)


def test_query_set_is_searched_in_blocks(spark, odd_documents, monkeypatch):
    items = spark.createDataFrame([(i, f"fox river w{i}x{i}") for i in range(20)], "item_id long, text string")
    whole = sorted(map(str, lexical_search.search(odd_documents, items).collect()))
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 100)
    assert sorted(map(str, lexical_search.search(odd_documents, items).collect())) == whole
    assert lexical_search.search(odd_documents, items.limit(0)).count() == 0
    assert lexical_search.search(odd_documents.limit(0), items).count() == 0


def test_few_accumulators_are_opened():
    documents = 1000
    docs = np.arange(documents)
    rare, common = docs[::50], docs
    held = np.concatenate([np.full(len(rare), 1), np.full(documents, 2)])
    block = lexical_search.Block(docs, np.concatenate([rare, common]), held, np.full(len(held), 10))
    best = lexical_search.Best(10)
    assert block.search([(1, 100), (2, 5)], best) == len(rare)
    assert best.docs.tolist() == rare[:10].tolist() and set(best.scores.tolist()) == {1050}


def test_stored_tokens_equal_the_library(spark, odd_documents, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    more = spark.createDataFrame([(50 + i, t) for i, t in enumerate([
        "It's <|endoftext|>fine<|startoftext|>, don't stop at 12345!?", "é ́x İΣ aΣ.", "x" * 5000,
        "a\x85b\x0bc\x1cd", "가 각"])], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text", F.lit("c").alias("ids")).unionByName(more, allowMissingColumns=True)
    token_store.write_tokens(documents.repartition(3), vocabulary_path(WORD_VOCABULARY), str(tmp_path / "t"))
    stored = token_store.read_tokens(spark, str(tmp_path / "t"))
    found = stored.orderBy("start").collect()
    expected = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (token_store.END,))
                       for r in documents.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == expected
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) for r in found])[:-1].tolist()
    sums = {r.start: r.ids_crc32 for r in token_store.with_checksums(stored).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) for r in found}


def test_stored_tokens_can_be_read_selectively(spark, tmp_path):
    documents = spark.range(5000).selectExpr("id as doc_id", "concat('word ', id, ' more') as text").coalesce(1)
    token_store.write_tokens(documents, vocabulary_path(WORD_VOCABULARY), str(tmp_path / "t"))
    group = pq.ParquetFile(glob.glob(str(tmp_path / "t" / "*.parquet"))[0]).metadata.row_group(0)
    columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "RLE_DICTIONARY" in columns["ids"].encodings
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    plan = token_store.read_metadata(spark, str(tmp_path / "t"))._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan
    one = token_store.read_tokens(spark, str(tmp_path / "t")).filter("doc_id = 77")
    assert "EqualTo(doc_id,77)" in one._jdf.queryExecution().executedPlan().toString() and one.count() == 1


def test_no_documents_give_no_tokens(spark, no_documents, tmp_path):
    token_store.write_tokens(no_documents, vocabulary_path(WORD_VOCABULARY), str(tmp_path / "t"))
    assert token_store.with_checksums(token_store.read_tokens(spark, str(tmp_path / "t"))).count() == 0
