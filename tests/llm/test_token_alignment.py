"""Token alignment against a comparison of all pairs of tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from cartwheel.llm import token_alignment, token_counts


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return token_counts.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), model.read()


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def by_definition(texts, files):
    one = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first, second = {i: token for token, i in files[0].items()}, token_alignment.piece_tokens(two)
    found, count = [], Counter()
    for text in texts:
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        if {b"".join(first[k] for k in a), b"".join(second[k] for k in b)} != {(" " + (text or "")).encode()}:
            found.append(([], [], "", []))
            continue
        x, y = spans([first[k] for k in a]), spans([second[k] for k in b])
        links = [(a[i], b[j]) for i, (s, e) in enumerate(x) for j, (t, f) in enumerate(y) if s < f and t < e]
        groups, low = [], 0
        for end in sorted({e for _, e in x} & {f for _, f in y}):
            inside = lambda ids, places: ",".join(str(k) for k, (s, e) in zip(ids, places) if low <= s and e <= end)
            groups.append(f"{inside(a, x)}|{inside(b, y)}")
            low = end
        count.update(links)
        found.append((a, b, ";".join(groups), links))
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(len(a), len(b), len(groups.split(";")) if groups else 0, len(links),
             sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for a, b, groups, links in found], count


def test_alignment_equals_all_pairs_of_tokens(spark, files, monkeypatch):
    rng = np.random.default_rng(5)
    words = ["the", "unbelievable", "Straße", "naïve", "日本語", "🙂", "re-tokenised!!", "1234567", "x", "<|endoftext|>", "<s>", "<0x41>", "  ", "\n\n\t", "\n ", "a\u00a0", "\u3000"]
    texts = [None, "", " ", "a▁b", "   lead", "end  ", "\x00\x01", *(" ".join(rng.choice(words, int(rng.integers(1, 60)))) for _ in range(80)), "aaa" * 500]
    texts += texts[9:11]
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 2_000)
    docs = spark.createDataFrame([(i if i != 6 else None, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, block int")
    figures, table = token_alignment.align_tokens(docs.repartition(3), *files)
    want, count = by_definition(texts, files)
    got = {r["doc_id"]: tuple(r)[1:] for r in figures.collect()}
    assert len(got) == len(texts) and got == {i if i != 6 else None: w for i, w in enumerate(want)}
    assert {(r["first"], r["second"]): r["count"] for r in table.collect()} == count
    assert token_alignment.align_tokens(docs.limit(0), *files)[0].count() == 0


def test_texts_that_end_in_one_space(spark, files):
    texts = ["end ", "two words ", "line\n ", "日本 ", "end", " ", "x  "]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    want, _ = by_definition(texts, files)
    assert all(figures[0] > 0 for figures in want)
    assert {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *files)[0].collect()} == dict(enumerate(want))


def test_long_stretches_and_irregular_groups():
    ends_a, ends_b, at, want = [], [], 0, []
    for n in [0, 1, 2, 3, 4, 5, 7, 8, 15, 16, 40, 100]:
        for _ in range(n):      # one to one
            at += 3
            ends_a, ends_b = ends_a + [at], ends_b + [at]
            want.append((len(ends_a), len(ends_b)))
        ends_a, ends_b, at = ends_a + [at + 1, at + 5], ends_b + [at + 2, at + 3, at + 5], at + 5
        want.append((len(ends_a), len(ends_b)))
    assert [*zip(*token_alignment.align(ends_a, ends_b))] == want
