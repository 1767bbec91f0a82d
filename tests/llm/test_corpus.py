import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wattline.llm import mixing, quality, suffix_tree, toxicity, warc


def test_quality_counts(odd_documents, no_documents):
    def brute(text):
        words = (text or "").encode().split()
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
        return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(again),
                len(words) < 20 or 100 * len(again) > 30 * len(words))

    found = quality.quality_report(odd_documents).collect()
    assert sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                  for r in found) == sorted(brute(r.text) for r in odd_documents.collect())
    assert not any(r.kept and r.base_failed for r in found)
    assert quality.keep_good(odd_documents).columns == odd_documents.columns
    assert quality.keep_good(odd_documents).count() == sum(r.kept for r in found)
    assert quality.quality_report(no_documents).count() == 0


def test_quality_fences_follow_the_source(spark):
    """Made-up texts: one source writes prices all the time, another never does."""
    rng = random.Random(1)
    text = lambda sign: " ".join(f"{sign if i % 2 else ''}w{rng.randrange(9999)}" for i in range(60))
    rows = [(i, text("$"), "en", "shop") for i in range(300)] + [(i, text(""), "en", "blog") for i in range(300, 600)]
    rows.append((600, text("$"), "en", "blog"))
    found = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in found.filter("not kept").collect()] == [600]


def quantile(values, share):
    """The smallest value that so many of all values do not exceed."""
    return sorted(values)[max(math.ceil(share * len(values)), 1) - 1]


def test_quality_verdicts_match_exact_quantiles(spark):
    """Made-up texts of two sources: verdicts follow fences computed from all values at once."""
    rng = random.Random(5)
    rows = []
    for i in range(700):
        source, marks = ("forum", 0.3) if i % 3 else ("news", 0.02)
        marks = marks if i % 25 else 6
        words = [f"w{rng.randrange(10**6)}" + "!" * int(rng.expovariate(1 / marks)) for _ in range(40)]
        if i % 40 == 7:  # some repeat a few of their words, but not enough for the base rules
            words[20:30] = words[:10]
            words += [f"v{rng.randrange(10**6)}" for _ in range(40)]
        rows.append((i, " ".join(words), "en", source))
    found = {r.doc_id: r for r in quality.quality_report(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    ratios = {}
    for i, text, _, source in rows:
        m = dict(zip([f.split()[0] for f in quality.METRICS.split(", ")], quality.measure(text.encode()), strict=True))
        if not found[i].base_failed:
            ratios[i] = source, {"marks_per_byte": m["n_marks"] / m["n_bytes"],
                                 "repeated_words": m["n_repeat_words"] / m["n_words"]}

    def fence(rule, sources):
        low, high, reach, allowance = quality.RULES[rule]
        values = [r[rule] for s, r in ratios.values() if s in sources]
        return quantile(values, high) * (1 + reach) - quantile(values, low) * reach + allowance, len(values)

    limits = {}
    for rule in ("marks_per_byte", "repeated_words"):
        everything, _ = fence(rule, {"forum", "news"})
        for source in ("forum", "news"):
            own, n = fence(rule, {source})
            limits[source, rule] = (own * n + everything * quality.PRIOR) / (n + quality.PRIOR)
    verdicts = Counter()
    for i, (source, ratio) in ratios.items():
        excess = max(r / limits[source, rule] for rule, r in ratio.items())
        if not 0.85 < excess < 1.15:  # a sketch's quantiles are up to 2% off
            assert found[i].kept == (excess < 1), (i, excess)
            verdicts[source, found[i].kept] += 1
    assert len(verdicts) == 4  # both sources have documents that stay and documents that go


def test_mix_meets_its_targets(spark, odd_documents, no_documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(0, 80), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    assert found and sorted(found) == sorted(mixing.mix(docs.repartition(7)).collect())
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    # Shares by weight, again and again until no source is above three times its size.
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    want, left = {}, set(sizes)
    while True:
        rest = sum(sizes.values()) - sum(want.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s for s in left if share[s] > 3 * sizes[s]}
        if not over:
            break
        want |= {s: 3 * sizes[s] for s in over}
        left -= over
    want |= share
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert taken[s] == pytest.approx(want[s], rel=0.03)
    repeated = mixing.repeat_by_mix(odd_documents)
    assert repeated.columns == odd_documents.columns and repeated.count() > 0
    assert mixing.mix(no_documents).count() == 0 and mixing.repeat_by_mix(no_documents).count() == 0


def test_suffix_tree_scores(spark, odd_documents, no_documents):
    out = F.col("doc_id") % 2 == 0
    rows = odd_documents.select("doc_id", "text").collect()
    tokens = [[*(r.text or "").encode().lower().split(), b"\n"] for r in rows]
    counts = Counter(w for r, ws in zip(rows, tokens, strict=True) if r.doc_id is None or r.doc_id % 2 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    base = [sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws) for ws in tokens]
    found = suffix_tree.score_texts(odd_documents, out).collect()
    assert {r.train_tokens for r in found} == {total}
    assert sorted((r.n_tokens, r.n_known) for r in found) == sorted(
        (len(ws), sum(w in counts for w in ws)) for ws in tokens)
    assert sorted(r.base_score for r in found) == pytest.approx(sorted(base))
    assert suffix_tree.score_texts(no_documents, out).count() == 0


def test_suffix_tree_learns_contexts(spark):
    """In made-up texts where each word decides the next, contexts beat single words."""
    rng, word = random.Random(4), {i: f"w{i}" for i in range(50)}
    texts = []
    for i in range(400):
        at, text = rng.randrange(50), []
        for _ in range(60):
            text.append(word[at])
            at = (at * 7 + rng.choice([1, 2])) % 50
        texts.append((i, " ".join(text)))
    found = suffix_tree.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 10 == 0)
    gain = found.filter("held_out").agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert gain[0] > -0.45 and gain[1] < -1.5


def brute_scores(texts):
    """Scores of texts by a tree that they teach, each state looked up in turn."""
    texts = [(*t.encode().split(), b"\n") for t in texts]
    seen = Counter(t[i:i + n] for t in texts for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total, once = sum(map(len, texts)), sum(n == 1 for k, n in seen.items() if len(k) == 1)
    unseen, states = min(0.5, max(once, 1) / total), {}

    def chance(context, word):
        if not context:
            return seen[(word,)] / total * (1 - unseen)
        if context not in states:
            return chance(context[1:], word)
        listed, weight = states[context]
        return listed[word] if word in listed else weight * chance(context[1:], word)

    for length in (1, 2):
        for context in [k for k, n in seen.items() if len(k) == length and n >= suffix_tree.CONTEXT and k[-1] != b"\n"]:
            size = seen[context]
            own = {k[-1]: (n - 0.5) / size for k, n in seen.items() if k[:-1] == context and n >= 2}
            parent = {w: chance(context[1:], w) for w in own}
            rest, others = 1 - sum(own.values()), max(1 - sum(parent.values()), 1e-9)
            gain = sum(p * math.log(p / parent[w]) for w, p in own.items()) + rest * math.log(rest / others)
            if own and gain >= max(0.01, (len(own) + 3 * math.sqrt(2 * len(own))) / (2 * size)):
                states[context] = own, rest / others
    assert {len(c) for c in states} == {1, 2}
    return [sum(math.log10(chance(t[max(0, i - 2):i], t[i])) for i in range(len(t))) for t in texts]


def test_suffix_tree_equals_brute_force(spark, monkeypatch):
    rng, texts = random.Random(11), []
    for _ in range(400):
        words = [rng.randrange(12), rng.randrange(12)]
        while len(words) < 20:
            words.append(rng.choice([(words[-1] + 1) % 12, (words[-1] * 5 + words[-2] * 7) % 12, rng.randrange(40)]))
        texts.append(" ".join(f"w{w}" for w in words))
    docs, expected = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), brute_scores(texts)
    # All runs broadcast, and most of them looked up.
    for share in (1e-6, 0.02):
        monkeypatch.setattr(suffix_tree, "SHARE", share)
        found = dict(suffix_tree.score_texts(docs, F.lit(False)).select("doc_id", "score").collect())
        assert all(abs(found[i] - x) < 1e-6 for i, x in enumerate(expected))


def test_suffix_tree_learns_rare_contexts(spark):
    """Made-up texts in which no word makes up 1/10,000 of all tokens."""
    texts = [(i, " ".join(f"w{(i * 20 + k) % 12_000}" for k in range(20))) for i in range(7_200)]
    found = suffix_tree.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.lit(False))
    assert found.agg(F.sum("score") / F.sum("n_tokens")).first()[0] > -0.5


def test_label_model_finds_the_hidden_class_from_votes_alone():
    """Made-up votes: ten voters fire mostly on the hidden class, two of them always together."""
    rng = np.random.default_rng(3)
    hidden = rng.random(4000) < 0.15
    votes = (rng.random((4000, 10)) < np.where(hidden[:, None], 0.6, 0.03)).astype(float)
    votes[:, 1] = votes[:, 0]
    found = toxicity.voter_posteriors(votes, 0.15)
    assert ((found > 0.5) == hidden).mean() > 0.98
    # Other voters, another outcome: these follow a class of their own.
    other = rng.random(4000) < 0.15
    votes = (rng.random((4000, 10)) < np.where(other[:, None], 0.6, 0.03)).astype(float)
    assert ((toxicity.voter_posteriors(votes, 0.15) > 0.5) == other).mean() > 0.98


def test_scores_are_scaled_to_the_labels():
    rng = np.random.default_rng(4)
    odds = rng.normal(0, 3, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(0.5 * odds + 1)))
    factor, shift = toxicity.scale_to_labels(odds, labels)
    assert abs(factor - 0.5) < 0.05 and abs(shift - 1) < 0.1


def test_toxicity_on_held_out_documents(spark, odd_documents, no_documents):
    """Made-up insults in made-up texts."""
    rng = random.Random(6)
    insults = ["grobnik", "grobling", "grobster", "snarfer", "snarfoid"]
    rows = []
    for i in range(900):
        words = [f"{rng.choice('bcdfgk')}{rng.choice('aeiou')}{rng.randrange(500)}" for _ in range(60)]
        if toxic := i % 6 == 0:
            for _ in range(rng.randrange(1, 4)):
                words[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = toxicity.toxicity_scores(table.drop("toxic"), table.select("doc_id", "toxic"), held_out).collect()
    tested = [(r.predicted, rows[r.doc_id][2]) for r in found if r.held_out]
    assert len(tested) == sum(zlib.crc32(str(i).encode()) % 3 == 1 for i in range(900))
    assert sum(p == t for p, t in tested) >= 0.97 * len(tested)
    odd = toxicity.toxicity_scores(odd_documents, table.select("doc_id", "toxic").limit(0), held_out)
    assert odd.filter("score between 0 and 1 and predicted = 0").count() == odd_documents.count()
    assert toxicity.toxicity_scores(no_documents, table.select("doc_id", "toxic"), held_out).count() == 0


def test_archives_round_trip(spark, out_dir):
    long, other = "<p>é</p>" * 200, "x" * 1000
    pages = [(1, "http://a/ b\r\nc", long), (2, None, long), (3, "http://b", long), (4, "u", "short"), (5, "v", "short"),
             (6, "w", None), (7, "x\r\n\r\ny", "a\r\n\r\nb"), (8, "y", other), (None, "z", other), (3, "http://b", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(table, f"file:{out_dir}/archives")
    found = warc.read_records(index, f"file:{out_dir}/archives").collect()
    got = sorted((str(r.page_id), r.url, r.payload_bytes, r.record_type, r.refers_to, r.html) for r in found)
    want = []
    for page, url, html in pages:
        refers = 3 if html == long and page != 3 else 8 if html == other and page != 8 else None
        want.append((str(page), url, len((html or "").encode()), "revisit" if refers else "response", refers,
                     None if refers else html or ""))
    assert sorted(got, key=str) == sorted(want, key=str)
    some = warc.read_records(index.filter("page_id in (4, 7)"), f"file:{out_dir}/archives")
    assert {r.html for r in some.collect()} == {"short", "a\r\n\r\nb"}
    empty = warc.write_archives(table.limit(0), f"file:{out_dir}/none")
    assert warc.read_records(empty, f"file:{out_dir}/none").count() == 0


def test_every_stage_takes_odd_documents(spark, odd_documents, no_documents, out_dir):
    for frame in (odd_documents, no_documents):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, frame, out_dir)
            assert result.count() <= 3 * frame.count()
            if name != corpus_pipeline.STAGES[-1][0]:
                assert result.columns == frame.columns


def test_token_ids_come_with_their_text(spark, odd_documents, out_dir):
    found = corpus_pipeline.token_ids(spark, odd_documents, out_dir)
    assert found.columns == ["doc_id", "ids", "text"]
    assert sorted(r.text for r in found.collect()) == sorted(r.text or "" for r in odd_documents.collect())
