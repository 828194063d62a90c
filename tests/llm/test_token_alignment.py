"""Token alignment against whole texts encoded by the libraries; the texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickguard.llm import queries, token_alignment

MODELS = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["", " ", "a", "  two  spaces  ", "line one \n line two\n\n  x", "naïve café tokenization", "日本語 テスト 🙂 𝔸ê𐍈 ꙮ", "\x00\t\r\n", "<s> </s> <|endoftext|>",
       "the  cat 　 sat", "a▁b", "fine ▁ but not this", "the cat " * 50, "x" * 3000, "don't we're 12 345,6 !!?"]


def by_hand(text):
    """Tokens of the whole text at once, cut by the bytes they stand for; None if these aren't the text's."""
    tokens = token_alignment.aligner(*MODELS)
    a = tokens.byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
    b = tokens.pieces.encode(text) if text else []
    covers = []
    for ids, names in ((a, tokens.a_bytes), (b, tokens.b_bytes)):
        at, spans = 0, []
        for i in ids:
            spans.append((at, at + len(names[i]), i))
            at += len(names[i])
        if not text or b"".join(names[i] for i in ids) != (" " + text).encode():
            return None
        covers.append(spans)
    links = [(x[2], y[2]) for x in covers[0] for y in covers[1] if x[0] < y[1] and y[0] < x[1]]
    ends = sorted({x[1] for x in covers[0]} & {y[1] for y in covers[1]})
    groups = [[[x[2] for x in c if start < x[1] <= end] for c in covers] for start, end in zip([0, *ends], ends)]
    return links, groups, len(a), len(b)


def expected_rows(texts):
    found = [by_hand(t or "") for t in texts]
    counts = Counter(p for f in found if f for p in set(f[0]))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    for f in found:
        if f is None:
            yield (0,) * 6 + ("",)
            continue
        links, groups, n_a, n_b = f
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        yield (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("most_common", [2_000_000, 20, 0])
def test_digests_match_whole_texts(spark, scratch, most_common):
    texts = [*ODD, None, "same text", "same text"]
    rows = [(i if i < len(ODD) + 1 else 77, t, "x") for i, t in enumerate(texts)] + [(None, "same text", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_links string")
    got = token_alignment.alignment_digests(spark, docs, *MODELS, most_common=most_common).collect()
    expected = [(r[0], *e) for r, e in zip(rows, expected_rows([r[1] for r in rows]))]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="abeth  ▁é日𝔸\n' ", max_size=40), min_size=1, max_size=5))
def test_parts_align_as_their_whole_text(texts):
    tokens = token_alignment.aligner(*MODELS)
    memo = token_alignment.PartMemo(tokens, lambda x: (x.broken, [], x.a * tokens.b_size + x.b, x.starts))
    at, owner, usable = memo.of(texts)
    rows, items, times = memo.items_of(at, owner)
    for i, text in enumerate(texts):
        whole = by_hand(text)
        assert usable[i] == (whole is not None)
        got = {(p // tokens.b_size, p % tokens.b_size): n for r, p, n in zip(rows.tolist(), items.tolist(), times.tolist()) if r == i}
        assert got == dict(Counter(whole[0] if whole else []))


def test_groups_cover_the_text(spark):
    docs = spark.createDataFrame(list(enumerate([*ODD, None])), "doc_id long, text string")
    for row in token_alignment.align_tokens(docs, *MODELS).collect():
        whole = by_hand(row.text or "")
        assert [[list(g.a), list(g.b)] for g in row.groups] == (whole[1] if whole else [])
        if row.groups:
            assert row.groups[-1].end == len(row.text.encode()) + 1
            assert all(x.end == y.start for x, y in zip(row.groups, row.groups[1:]))


def test_registered_query(spark, scratch):
    texts = ["the cat sat on the mat", None, "", "the cat, naïvely"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = queries.document_token_alignment(spark, scratch)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == [(i, *e) for i, e in enumerate(expected_rows(texts))]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/none/documents.parquet")
    assert queries.document_token_alignment(spark, f"{scratch}/none").count() == 0
