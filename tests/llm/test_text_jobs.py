"""Text-collection jobs against brute-force versions on small made-up rows."""

import re
import tracemalloc
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from cartwheel.llm import (decontamination, embedding_dedup, language_id, ngram_join, sharding, source_mix,
                           substring_dedup, token_counts, toxicity, url_filter)
from cartwheel.session import checkpoint_root

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sha", "to", "vi") for b in ("", "ran", "sol", "ti", "x")]
DOCS = "doc_id bigint, text string, lang string, source string, _size string, label string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = np.random.default_rng(1)
    prose = lambda n: [WORDS[i] for i in rng.integers(0, len(WORDS), n)]
    base, passage, out = prose(120), prose(20), []
    for i in range(60):
        text = prose(int(rng.integers(1, 80)))
        if i % 3 == 0:
            text = list(base)
            for k in rng.integers(0, len(text), i // 6):
                text[k] = "edit" + str(rng.integers(0, 99))
        if i % 5 == 0:
            text[4:4] = passage
        out.append((i + 10, " ".join(text), "en", f"s{i % 4}", "clash", None))
    out += [(1, None, None, None, None, None), (2, "", None, None, None, None), (3, " \t\n", "en", "s1", None, None),
            (None, " ".join(base), "en", "s1", None, None), (None, None, None, None, None, None),
            (4, "one  two", "en", None, None, None), (5, "ONE\ttwo", "en", None, None, None),
            (6, " ".join(prose(30_000)), "en", "s2", None, None), out[3], out[3]]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def grouped(pairs, ids):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 50)])
def test_shingle_groups(docs, rows, empty, size, percent):
    sets = []
    for row in rows:
        words = words_of((row[1] or "").lower())
        sets.append((row[0], {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()))
    known = [s for s in sets if s[0] is not None and s[1]]
    pairs = [(a, b) for a, x in known for b, y in known if a < b and 100 * len(x & y) >= percent * len(x | y)]
    root = grouped(pairs, {i for i, _ in sets if i is not None})
    got = ngram_join.ngram_components(docs, size, percent).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, len(s), root.get(i)) for i, s in sets), key=str)
    assert ngram_join.ngram_components(empty).count() == 0


def test_large_families_are_compared_in_blocks():
    rng = np.random.default_rng(2)
    sets = [np.unique(np.concatenate([rng.integers(0, 9, 1), np.arange(20, 420 + 30 * (i % 7))])).astype(np.uint64) for i in range(300)]
    maps = [np.frombuffer(ngram_join.bitmaps(s), dtype=np.uint64) for s in sets]
    links = ngram_join.connect(np.array(list(map(len, sets))), maps, 95, None, sets)
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 95 * len(np.union1d(a, b))
    assert all(similar(sets[a], sets[b]) for a, b in links)
    want = grouped([(a, b) for a in range(300) for b in range(a) if similar(sets[a], sets[b])], range(300))
    assert grouped(links, range(300)) == want


@pytest.mark.parametrize("size", [13, 4, 30])
def test_repeated_passages(docs, rows, empty, size):
    first = {}
    for i, text, *_ in rows:
        words = words_of(text)
        for k in range(len(words) - size + 1 if i is not None else 0):
            first[tuple(words[k:k + size])] = min(i, first.get(tuple(words[k:k + size]), i))
    want = []
    for i, text, *_ in rows:
        words, cut = words_of(text), set()
        for k in range(len(words) - size + 1 if i is not None else 0):
            if first[tuple(words[k:k + size])] < i:
                cut.update(range(k, k + size))
        want.append((i, len(words), len(cut), " ".join(w for k, w in enumerate(words) if k not in cut)))
    got = substring_dedup.remove_repeated_passages(docs, size).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_embedding_groups(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(6, 16))
    data = [(i, (centre[i % 6] + rng.normal(size=16) * 0.11).tolist(), i % 2) for i in range(200)]
    data += [(300, data[0][1], 0), (301, [2 * x for x in data[0][1]], 0)]
    odd = [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, [None] * 16, 0), (404, data[0][1], None),
           (405, [], 1), (406, [1.0, 2.0], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in data}
    pairs = [(a, b) for a, _, x in data for b, _, y in data if a != b and x == y and unit[a] @ unit[b] >= 0.98]
    root, links = grouped(pairs, [r[0] for r in data + odd]), defaultdict(int)
    for a, _ in pairs:
        links[a] += 1
    frame = spark.createDataFrame(data + odd, "vec_id bigint, embedding array<double>, label int")
    rows_per_cell, embedding_dedup.ROWS_PER_CELL = embedding_dedup.ROWS_PER_CELL, 20
    try:
        got = {tuple(r) for r in embedding_dedup.embedding_groups(frame).collect()}
    finally:
        embedding_dedup.ROWS_PER_CELL = rows_per_cell
    assert len(pairs) > 100 and got == {(i, links[i], root[i], root[i] == i) for i, *_ in data + odd}
    assert embedding_dedup.embedding_groups(frame.limit(0)).count() == 0


def test_large_labels_meet_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    units = rng.normal(size=(700, 12))
    units[350:] = units[rng.integers(0, 60, 350)] + rng.normal(size=(350, 12)) * 0.08
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.where(np.arange(700) % 7 < 4, 1, 2)
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :]) & ~np.eye(700, dtype=bool)
    root = grouped(np.argwhere(near).tolist(), range(700))
    frame = spark.createDataFrame([(i, u.tolist(), int(x)) for i, (u, x) in enumerate(zip(units, labels))],
                                  "vec_id bigint, embedding array<double>, label int").repartition(3)
    for name, value in {"BLOCK_ROWS": 60, "ROWS_PER_CELL": 5, "VISITORS": 16, "LEADING": 4, "FAMILY_ROWS": 8}.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    got = {tuple(r) for r in embedding_dedup.embedding_groups(frame).collect()}
    assert near.sum() > 500 and got == {(i, int(near[i].sum()), root[i], root[i] == i) for i in range(700)}


def test_embeddings_take_little_room(spark):
    """Vectors in random directions, which no cells keep apart: less is stored than the vectors themselves take."""
    vectors = np.random.default_rng(8).normal(size=(6000, 128)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, label int")
    root = Path(urlparse(checkpoint_root(spark)).path)
    stored = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    before = stored()
    assert embedding_dedup.embedding_groups(frame).where("kept").count() == 6000
    assert stored() - before < vectors.nbytes


def test_mix_meets_targets(docs, rows, empty):
    got = source_mix.mix_sources(docs, [3, 1, 2]).collect()
    again = source_mix.mix_sources(docs.repartition(2), [3, 1, 2]).collect()
    assert len(got) == len(rows) and sorted(got, key=str) == sorted(again, key=str)
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert r["mix"]["size"] == len(words_of(r["text"])) and 0 <= r["mix"]["copies"] <= 2
        taken[r["source"]] += r["mix"]["size"] * r["mix"]["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["mix"]["size"])
        target[r["source"]] = r["mix"]["target"]
    assert all(abs(taken[s] - target[s]) <= 1.5 * largest[s] for s in target)
    total = sum(len(words_of(r[1])) for r in rows)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert source_mix.mixed_documents(docs, [1]).columns == docs.columns
    assert source_mix.mix_sources(empty, [3, 1, 2]).count() == 0


def test_shards(docs, rows, empty):
    got = sharding.assign_shards(docs, 4).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        shards[r["doc"]["text"]].add(r["shard"])
    assert len(got) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.longest_first([(1, 5), (2, 4), (3, 3), (4, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0}
    assert sharding.assign_shards(empty, 4).count() == 0


def test_repeated_rows_are_kept_once(spark, docs, empty):
    base, other, third = (" ".join(WORDS[k:k + 12]) for k in (0, 12, 24))
    rows = [(1, base), (2, base), (3, other), (3, third), (None, third), (None, base), (None, "only here"), (4, None)]
    frame = spark.createDataFrame([(i, t, "en", "s", "clash", None) for i, t in rows * 2], DOCS)
    got = ngram_join.one_per_group(frame)
    assert got.columns == frame.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got.collect()) == sorted(
        [(1, base), (3, other), (3, third), (0, "only here"), (4, "")])
    assert ngram_join.one_per_group(docs.union(docs)).count() == ngram_join.one_per_group(docs).count()
    assert ngram_join.one_per_group(empty).count() == 0


def test_addresses(spark):
    urls = ["http://a.NET/x", "https://b.example.net/en/1?q#f", "https://example.net/en", "x://notnet/", "http://net", None, "net/",
            "http://example.com/de/", "http://m.example.com/fr/de/", "http://my.org/fr/a\nb", "http://example.com.evil.biz/de/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = {r["page"]["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in url_filter.judge_urls(pages, url_filter.WEB_RULES).collect()}
    assert got == {0: ("a.net", "/x", "net/", "block"), 1: ("b.example.net", "/en/1", "example.net/en/", "allow"),
                   2: ("example.net", "/en", "net/", "block"), 3: ("notnet", "/", None, "allow"), 4: ("net", "", None, "allow"),
                   5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("example.com", "/de/", "example.com/de/", "block"),
                   8: ("m.example.com", "/fr/de/", None, "allow"), 9: ("my.org", "/fr/a\nb", "org/fr/", "allow"),
                   10: ("example.com.evil.biz", "/de/", None, "allow")}


def test_token_counts_equal_the_tokenizer(spark, empty):
    import os

    import tiktoken

    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=token_counts.PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
    texts = ["The unbelievable unbelievers' 1234567 re-tokenised!!", "", None, "naïve 日本語 🙂🙂 \n\n  x", "a" * 700, "<|endoftext|>", " " * 50]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(frame, ranks).collect()}
    assert got == {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(empty, ranks).count() == 0


def test_leaks(spark, empty):
    # Made-up questions and documents.
    item = "On Monday Ann had 12 apples and gave 5 kg of them to Bob because Ann likes him a lot today."
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (None, item), (3, None)], "item_id bigint, text string")
    texts = [f"Before. {item.upper()} After.", "Before. " + item.replace("Ann", "Eve").replace("12", "40") + " After.",
             item.replace("Ann", "Eve", 1), "Nothing of the sort was ever written here, not on Monday and not today.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in decontamination.leaked_items(docs, benchmark).collect()}
    assert got.get((0, 1)) is True and got.get((1, 1)) is False and got.get((2, 1)) is False and not any(d in (3, 4, 5) for d, _ in got)
    verbatim = spark.createDataFrame([(9, f"some text {item} more")], "doc_id bigint, text string")
    assert [tuple(r)[:2] for r in decontamination.leaked_items(verbatim, benchmark).collect()] == [(9, 1)]
    assert {3, 4, 5} <= {r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()}
    assert decontamination.leaked_items(empty, benchmark).count() == 0
    assert decontamination.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_leaks_in_other_letter_case_and_after_a_colon(spark):
    # Made-up questions and documents.
    items = ["Für welche Straße zahlt die Stadt Köln im Jahr die größte Summe an Gebühren?", "What is the capital of Peru?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    texts = [items[0].upper(), items[0].lower(), f"Question: {items[1]}", "Question: What is the capital of Chile?",
             "They said that Lima is the capital of Peru."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {tuple(r) for r in decontamination.leaked_items(docs, benchmark).select("doc_id", "item_id", "verbatim").collect()}
    assert got == {(0, 0, True), (1, 0, True), (2, 1, True), (3, 1, False)}


def test_leaks_with_changed_values(spark):
    # Made-up questions and documents.
    items = ["If Tom buys 3 pens and 5 books, how many things does he own?", "She adds 2 cups of milk and 2 spoons of sugar to it.",
             "The list is 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16."]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    texts = [items[0].replace("3", "4").replace("5", "4"), items[1].replace("2", "3", 1).replace("2", "5"), "7 " * 40,
             f"{items[1]} Later {items[1].replace('2', '6')}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {tuple(r) for r in decontamination.leaked_items(docs, benchmark).select("doc_id", "item_id", "verbatim").collect()}
    assert got == {(0, 0, False), (1, 1, False), (3, 1, True)}


def test_leaks_of_passages_from_long_items(spark):
    # Made-up reading item; documents hold a passage of it.
    words = [WORDS[i] + WORDS[j] for i, j in np.random.default_rng(12).integers(0, len(WORDS), (1000, 2))]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    texts = [" ".join(["before", *words[at:at + n], "after"]) for at, n in ((300, 400), (50, 13), (700, 12))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {(r["doc_id"], r["covered"]) for r in decontamination.leaked_items(docs, benchmark).collect()} == {(0, 0.4), (1, 0.013)}
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()] == [2]


def test_toxicity_on_held_out_texts(spark, empty):
    rng = np.random.default_rng(6)
    data = []
    for i in range(600):    # made-up prose; two invented words stand for insults
        text = [WORDS[k] + WORDS[j] for k, j in rng.integers(0, len(WORDS), (60, 2))]
        if i % 4 == 0:
            text[int(rng.integers(0, 60))] = ("Blorgh!", "zwackel,")[i % 8 == 0]
        data.append((i, " ".join(text), "en", int(i % 4 == 0)))
    frame = spark.createDataFrame(data + [(900, None, None, None), (901, "", "en", 0)], "doc_id bigint, text string, lang string, toxic int")
    model = toxicity.learn_toxicity(frame.select("doc_id", "text", "lang"), frame.where("doc_id < 400").select("doc_id", "toxic"))
    held = toxicity.score_toxicity(frame, model).where("doc.doc_id >= 400").collect()
    right = [(r["score"] >= toxicity.CUT) == bool(r["doc"]["toxic"]) for r in held]
    assert len(held) == 202 and np.mean(right) > 0.95 and all(0 <= r["score"] <= 1 for r in held)
    assert toxicity.without_toxic(frame, model).columns == frame.columns
    assert toxicity.score_toxicity(empty, toxicity.learn_toxicity(empty, frame.limit(0).select("doc_id", "toxic"))).count() == 0


def test_languages_on_held_out_texts(spark, empty):
    rng = np.random.default_rng(8)
    sounds = {"xa": ["ka", "ok", "ak"], "xb": ["é", "lu", "me"]}     # two invented languages
    data = [(i, " ".join("".join(rng.choice(sounds[lang], 3)) for _ in range(30)), lang) for i in range(80) for lang in sounds]
    frame = spark.createDataFrame(data + [(500, None, "xa"), (501, "12 !?", "xa"), (502, "", None)], "doc_id bigint, text string, lang string")
    model = language_id.learn_languages(frame.where("doc_id < 50"))
    got = language_id.identify_languages(frame, model).join(frame.select("doc_id", "text", "lang").distinct(), "doc_id").collect()
    assert {r["lang_pred"] for r in got if r["doc_id"] >= 500} == {"und"}
    only = language_id.identify_languages(frame.where("lang = 'xb' AND doc_id BETWEEN 50 AND 80"), model).collect()
    assert len(only) == 30 and {r["lang_pred"] for r in only} == {"xb"}
    assert language_id.identify_languages(empty, language_id.learn_languages(empty)).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, data_dir):
    import corpus_pipeline

    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    placed = corpus_pipeline.run(spark, root)
    assert set(docs.columns) < set(placed.columns) and placed.count() > docs.count() / 2
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), root).columns == docs.columns, name


def test_columns_of_any_name_keep_their_values(spark):
    names = ["_id", "_size", "_place", "_copy", "mix", "size", "doc", "rank", "_doc", "copies"]
    text = lambda i: " ".join(WORDS[(i * 7 + k * (1 + i % 5)) % len(WORDS)] for k in range(40))
    frame = spark.createDataFrame([(i, text(i), f"s{i % 2}", *[f"{n}{i}" for n in names]) for i in range(30)],
                                  f"doc_id bigint, text string, source string, {', '.join(f'{n} string' for n in names)}")
    rows = set(map(tuple, frame.collect()))
    for kept in (ngram_join.one_per_group(frame), source_mix.mixed_documents(frame, [1, 2])):
        got = set(map(tuple, kept.collect()))
        assert kept.columns == frame.columns and got and got <= rows


def test_pipeline_drops_toxic_copied_and_leaked_documents(spark, tmp_path):
    import corpus_pipeline

    # Made-up prose; an invented word stands for insults, and one benchmark question is planted.
    rng = np.random.default_rng(11)
    prose = lambda n: [WORDS[i] + WORDS[j] for i, j in rng.integers(0, len(WORDS), (n, 2))]
    question = " ".join(prose(25))
    rows = []
    for i in range(900):
        words = prose(60)
        if i % 4 == 0:
            words[i % 60] = "blorgh"
        rows.append([i, " ".join(words), "en", f"s{i % 3}", "mine"])
    rows[501][1] = rows[401][1] + " again"
    rows[503][1] += " " + question
    schema = "doc_id bigint, text string, lang string, source string, shard string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    toxic = set(range(0, 900, 4))
    assert len(kept["toxicity"] & toxic) < 5 and len(kept["toxicity"]) > 640
    assert kept["toxicity"] - kept["near_copies"] == {501} and kept["near_copies"] - kept["benchmark_leaks"] == {503}
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert placed.count() == docs.count() and {r["shard"] for r in placed.select("shard").distinct().collect()} == set(range(16))


def test_large_sets_are_compared_in_little_memory():
    rng = np.random.default_rng(8)
    sets = [np.unique(rng.integers(0, 2 ** 63, 20_000, dtype=np.uint64)) for _ in range(60)]
    sets += [s[::2] for s in sets]
    tracemalloc.start()
    got = ngram_join.intersections(sets, sets[::-1])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000
    assert [got[0, 119], got[0, 59], got[60, 59], got[0, 0]] == [len(sets[0]), len(sets[60]), len(sets[60]), 0]


@pytest.mark.parametrize("percent", [90, 80, 70, 50])
def test_similar_sets_share_a_code_and_others_do_not(percent):
    rng = np.random.default_rng(7)
    common = np.sort(rng.integers(0, 2 ** 63, 40, dtype=np.uint64) * np.uint64(2))     # shingles that all texts may hold
    bands = ngram_join.size_bands(percent)

    def codes(values):
        return set(ngram_join.part_codes(values, np.where(np.isin(values, common), 16, 100), bands, percent).tolist())

    unrelated = [codes(np.unique(np.concatenate([common, rng.integers(0, 2 ** 63, 360, dtype=np.uint64) * np.uint64(2)])))
                 for _ in range(60)]
    if percent >= 80:
        assert sum(len(a & b) > 0 for a in unrelated for b in unrelated if a is not b) < 40
    for trial in range(3000):
        size = int(rng.integers(1, 60)) if trial % 3 else int(rng.integers(60, 900))
        one = np.unique(rng.integers(0, 2 ** 63, size, dtype=np.uint64) * np.uint64(2))
        differ = (100 - percent) * 2 * size // (100 + percent)
        dropped = int(rng.integers(0, differ + 1))
        added = rng.integers(0, 2 ** 63, int(rng.integers(0, differ + 2)), dtype=np.uint64) * np.uint64(2)
        two = np.unique(np.concatenate([rng.permutation(one)[dropped:], added]))
        shared = len(np.intersect1d(one, two))
        if 100 * shared >= percent * len(np.union1d(one, two)) and not np.array_equal(one, two):
            assert codes(one) & codes(two)
