import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from wattline.llm import exact_dedup, near_copies, span_dedup
from wattline.llm.components import components


def rows_of(frame):
    return frame.select("doc_id", "text").collect()


def test_exact_groups(odd_documents, no_documents):
    groups = defaultdict(list)
    for r in rows_of(odd_documents):
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", r.text or "").encode()).hexdigest()
        groups[digest].append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
    # Both with every digest heavy and with none.
    for share in (1e-4, 0.99):
        found = exact_dedup.exact_groups(odd_documents, share).collect()
        assert len(found) == odd_documents.count()
        for digest, members in groups.items():
            own = [r for r in found if r.text_sha256 == digest]
            best = min(members)
            assert {r.group_size for r in own} == {len(members)}
            assert {r.keep_id for r in own} == {None if best[1] else best[2]}
            assert sum(r.kept for r in own) == 1
    kept = exact_dedup.drop_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == len(groups)
    assert exact_dedup.exact_groups(no_documents).count() == 0


def similar_texts():
    """Families of copies with a few changed words, and texts that share a passage only."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts, passage = [], [word() for _ in range(40)]
    for _ in range(6):
        base = [word() for _ in range(rng.choice([9, 10, 14, 60, 200, 300]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[:rng.randrange(len(copy) - 2, len(copy) + 1)]))
        texts.append(" ".join(base[:20] + passage + base[20:40]))
    return texts


def brute_components(rows, width=3, percent=90):
    sets = []
    for r in rows:
        words = (r.text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    up = list(range(len(rows)))

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                up[root(i)] = root(j)
    least = defaultdict(set)
    for i, r in enumerate(rows):
        least[root(i)].add(r.doc_id)
    ids = {i: min((x for x in s if x is not None), default=None) for i, s in least.items()}
    return sorted((str(r.doc_id), len(s), str(ids[root(i)])) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))


def test_near_copies_equal_brute_force(spark, odd_documents, no_documents, monkeypatch):
    texts = spark.createDataFrame(list(enumerate(similar_texts())), "doc_id long, text string")
    for frame, slice_, *likeness in ((odd_documents, 200_000, 3, 90), (texts, 200_000, 5, 80), (texts, 500, 3, 90)):
        monkeypatch.setattr(near_copies, "SLICE", slice_)
        found = near_copies.near_copies(frame, *likeness).collect()
        assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == brute_components(
            rows_of(frame), *likeness)
    kept = near_copies.drop_near_copies(texts)
    assert kept.count() == len({x[2] for x in brute_components(rows_of(texts))})
    assert near_copies.near_copies(no_documents).count() == 0


def test_inverted_lists_find_all_similar_sets():
    rng = np.random.default_rng(3)
    base = rng.choice(10_000, 60, replace=False)
    sets = [np.unique(np.where(rng.random(60) < 0.04, rng.integers(0, 10_000, 60), base)) for _ in range(80)]
    index = near_copies.InvertedLists(sets)
    for a in sets:
        brute = [i for i, b in enumerate(sets)
                 if 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))]
        assert sorted(index.similar(a)) == brute


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 130)] + [(200, 200), (7, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 130)}}


def test_repeated_passages(spark, odd_documents, no_documents):
    passage = ("Rain fell on the harbour all night long. The boats stayed in until the wind had turned. "
               "Old men sat by the door and told the same stories. ")
    docs = [(1, "Alpha beta gamma. " + passage + "Unique ending here."), (2, passage + "Another tail."),
            (3, "No copy at all. The the the. By. The."), (4, "The the the. By. The."), (5, None)]
    found = {r.doc_id: r for r in span_dedup.remove_repeated_passages(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[1].text == docs[0][1] and found[2].text == "Another tail."
    assert found[3].text == docs[2][1] and found[4].text == docs[3][1] and found[5].text == ""
    odd = span_dedup.remove_repeated_passages(odd_documents)
    assert odd.count() == odd_documents.count()
    assert {r.text for r in odd.filter("doc_id in (5, 6, 11)").collect()} <= {"", " "} or odd.filter(
        "doc_id is null and text != ''").count() == 1
    assert span_dedup.remove_repeated_passages(no_documents).count() == 0


def test_sentences_cover_the_text():
    for text in (b"", b" a. b! \n\n c", b"x " * 50 + b". y", "一。二！三".encode()):
        parts = span_dedup.sentences(text)
        assert b"".join(text[a:b] for a, b, _ in parts) == text


def test_long_sentences_are_cut_alike_whatever_precedes():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5)).encode()
    for _ in range(50):
        passage = [word() for _ in range(100)]
        texts = [b" ".join([word() for _ in range(n)] + passage) for n in (0, 1, 7, 40)]
        parts = [[b" ".join(words) for _, _, words in span_dedup.sentences(t)] for t in texts]
        assert all(len(p.split()) <= span_dedup.LONGEST for own in parts for p in own)
        shared = set(parts[0]).intersection(*parts[1:])
        assert sum(len(p.split()) for p in shared) >= 100 - 2 * span_dedup.LONGEST
    same = span_dedup.sentences(b"x " * 1000)
    assert len(same) < 1000 / span_dedup.LONGEST * 1.2


def test_lists_and_short_texts_are_removed(spark):
    menu = "".join(f"Dish {i}\nwith rice\n" for i in range(40))
    docs = [(1, "Our menu for today is here.\n" + menu + "Bye."), (2, "Other words come first.\n" + menu),
            (3, "Only one sentence here"), (4, "Only one sentence here"), (5, "Two of them. Here."),
            (6, "\nTwo of them. Here."), (7, "One. Two. Three. Four and a last line of nine whole words here. Ah. Oh. No."),
            (8, "One. Two. Three. Four and a last line of nine whole words here. Ah. Oh. No.")]
    found = {r.doc_id: r.text for r in span_dedup.remove_repeated_passages(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {**dict(docs), 2: "Other words come first.\n", 4: "", 6: "", 8: ""}


def test_runs_cover_every_passage():
    rng = random.Random(9)
    for _ in range(300):
        lines = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice([1, 1, 2, 9]))) + "\n" for _ in range(12)]
        if sum(len(x.split()) for x in lines) < span_dedup.LEAST_WORDS:
            continue
        own = span_dedup.runs("".join(lines).encode())
        longer = {h for _, _, h in span_dedup.runs("".join(["a b\n", *lines, "c d\n"]).encode())}
        assert {i for at, size, h in own if h in longer for i in range(at, at + size)} == set(range(12))


def test_searches_of_a_large_block_are_bounded(spark):
    rows = [(i, 0, 0, 20, 20, i % 10 == 0, list(range(10))) for i in range(2000)]
    judged = spark.createDataFrame(rows, "node long, block long, hub long, slices long, searches long, "
                                         "like_hub boolean, shingles array<long>")
    dealt = near_copies._dealt(judged)
    assert max(r["count"] for r in dealt.groupBy("part").count().collect()) < 400
    assert dealt.filter("sought").count() == 20 * 1800


def test_search_links_similar_sets_and_names_those_apart_from_the_hub():
    base = np.arange(100)
    sets = [base, np.append(base[:98], [500, 501]), base + 1000, np.append(base[:97], [600, 601, 602]) + 1000,
            np.arange(5000, 5100)]
    table = pa.table({"node": range(5), "hub": [0] * 5, "like_hub": [False] * 5, "indexed": [True] * 5,
                      "sought": [True] * 5, "shingles": [x.tolist() for x in sets]})
    found = near_copies._search(table, 90).to_pylist()
    assert [tuple(r.values()) for r in found] == [(1, 0, False), (2, 2, True), (3, 2, True), (4, 4, True)]
    assert near_copies._search(table.slice(0, 1), 90).num_rows == 0


def test_keys_are_counted_across_batches():
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 4, 5, 5, 6, 6]
    for width in range(1, 14):
        batches = [pa.RecordBatch.from_pydict({"key": keys[i:i + width], "node": list(range(i, min(i + width, 13))),
                                               "spare": [0] * len(keys[i:i + width])}) for i in range(0, 13, width)]
        found = [(r["key"], r["node"], r["n"]) for b in near_copies._counted(iter(batches)) for r in b.to_pylist()]
        assert found == [(k, i, None if k in (1, 6) else keys.count(k)) for i, k in enumerate(keys) if k not in (2, 4)]
