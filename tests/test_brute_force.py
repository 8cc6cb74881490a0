"""Jobs without a SQL statement, checked against plain-Python brute force on small tables."""

import pytest

from reelkit.plans import text as text_jobs
from reelkit.sources.tables import read_table


def catalogue(spark, base):
    """One row per id: smallest title (nulls last), then smallest length (nulls last)."""
    pdf = read_table(spark, base, "item_info").toPandas().drop_duplicates()
    pdf = pdf.sort_values(["id", "title", "length"], na_position="last", kind="mergesort")
    return pdf.groupby("id", as_index=False).head(1)


def greedy(text, words, longest):
    out, i = [], 0
    while i < len(text):
        for size in range(min(longest, len(text) - i), 0, -1):
            if text[i:i + size] in words:
                out.append(text[i:i + size])
                i += size
                break
        else:
            i += 1
    return out


def test_cjk_segmentation(spark, data_dir):
    lex = read_table(spark, data_dir, "lexicon").toPandas()
    words = set(lex[lex.kind == "dict"].word)
    longest = max(map(len, words))
    cat = catalogue(spark, data_dir)
    cat = cat[(cat.language == "zh") & cat.description.notna()]
    want = sorted((int(r.id), i, w) for r in cat.itertuples()
                  for i, w in enumerate(greedy(r.description, words, longest)))
    got = sorted(tuple(r) for r in text_jobs.cjk_segmentation(spark, data_dir).collect())
    assert got == want


def textrank_plain(words, d=0.85, tol=0.001, rounds=200):
    nbrs = {w: set() for w in words}
    for i, a in enumerate(words):
        for b in words[i + 1:i + 5]:
            if a != b:
                nbrs[a].add(b)
                nbrs[b].add(a)
    s = {w: 0.0 for w in nbrs}
    for _ in range(rounds):
        new = {v: (1 - d) + d * sum(s[u] / len(nbrs[u]) for u in nbrs[v]) for v in nbrs}
        moved = max(abs(new[v] - s[v]) for v in nbrs)
        s = new
        if moved <= tol:
            break
    return s


def test_word_textrank(spark, small_dir):
    tokens = {r.item_id: r.words for r in text_jobs.item_tokens(spark, small_dir).collect()}
    got = {}
    for r in text_jobs.word_textrank(spark, small_dir).collect():
        got.setdefault(r.item_id, {})[r.word] = r.rank
    for item, words in list(tokens.items())[:40]:
        if not words:
            assert item not in got
            continue
        want = textrank_plain(list(words))
        assert set(got[item]) == set(want)
        for w, v in want.items():
            assert got[item][w] == pytest.approx(v, abs=1e-9)


def test_textrank_keywords(spark, small_dir):
    tokens = {r.item_id: r.words for r in text_jobs.item_tokens(spark, small_dir).collect()}
    idf = {r.word: r.idf for r in text_jobs.keyword_idf(spark, small_dir).collect()}
    want = set()
    for item, words in tokens.items():
        ranks = textrank_plain(list(words)) if words else {}
        if len(ranks) < 11:
            continue
        weights = sorted(((-(r * idf.get(w, 1.0)), w) for w, r in ranks.items()))[:10]
        want |= {(item, w) for _, w in weights}
    got = {(r.item_id, r.word) for r in text_jobs.textrank_keyword_job(spark, small_dir).collect()}
    assert got == want
