"""Document operators on small made-up rows: odd values, ties, repeats and brute-force results."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkit.llm import (exact_dedup, line_dedup, mixing, pieces, quality, secret_scan, simhash,
                         toxicity)

SCHEMA = "doc_id bigint, text string, source string, _n string, size string, spans string"


def table(spark, rows):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, s, "x", "y", "z") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta", "theta"]
    prose = [" ".join(rng.choices(words, k=rng.randint(3, 90))) for _ in range(40)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(prose)]
    rows += [(100 + i, t.replace(" ", " \t"), "s0") for i, t in enumerate(prose[:5] * 3)]
    rows += [(200, None, None), (201, "", "s1"), (202, " \n ", None), (None, "alpha beta", "s2"),
             (203, "word " * 30_000, "s1"), (5, prose[5], "s2"), (204, "▁ a  ö漢🎉\n", "s1")]
    return table(spark, rows)


def test_exact_copies(spark, docs):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    rows = docs.select("doc_id", "text").collect()
    for r in rows:
        groups.setdefault(norm(r.text), []).append(r.doc_id)
    expected = sorted((r.doc_id if r.doc_id is not None else -1,
                       min((i for i in groups[norm(r.text)] if i is not None), default=None),
                       len(groups[norm(r.text)]),
                       hashlib.sha256(norm(r.text).encode()).hexdigest()) for r in rows)
    for tracked in (2, 1024):
        found = exact_dedup.exact_copies(docs, tracked).collect()
        assert sorted((r.doc_id if r.doc_id is not None else -1, r.keep_id, r.group_size,
                       r.text_sha256) for r in found) == expected
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {norm(r.text) for r in kept.collect()} == set(groups)


def test_repeated_rows_and_ids_keep_one_row_of_each_text(spark):
    copied, unique, twice = "alpha beta gamma delta", "one two three four five", "red green blue"
    docs = table(spark, [(1, copied, "s"), (2, copied, "s"), (2, unique, "s"), (3, twice, "s"),
                         (3, twice, "s"), (None, copied, "s")])
    for drop in (exact_dedup.drop_exact_copies, simhash.drop_near_duplicates):
        assert sorted((r.doc_id, r.text) for r in drop(docs).collect()) == [
            (1, copied), (2, unique), (3, twice)]


def test_near_duplicates_match_brute_force(spark, docs):
    rng = random.Random(1)
    codes = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        codes.append(rng.choice(codes) ^ sum(1 << b for b in rng.sample(range(64), 4)))
    codes = sorted(set(codes))
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in signed],
                                                            "fingerprint bigint"))

    def groups(pairs):
        leader = {c: c for c in signed}

        def top(c):
            while leader[c] != c:
                c = leader[c]
            return c

        for a, b in pairs:
            leader[top(a)] = top(b)
        return sorted(sorted(c for c in signed if top(c) == t) for t in {top(c) for c in signed})

    near = [(signed[i], signed[j]) for i in range(len(codes)) for j in range(i)
            if (codes[i] ^ codes[j]).bit_count() <= 4]
    assert groups([(r.a, r.b) for r in links.collect()]) == groups(near)

    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == docs.select("doc_id").distinct().count()
    assert found[200].fingerprint == "0" * 16 and found[202].component_id == 200
    assert found[100].component_id == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id = 100").count() == 0


def test_fingerprint_of_short_and_repeated_shingles():
    one = simhash.text_fingerprint(b"Two words")
    assert one == simhash.text_fingerprint(b" two\twords ") != 0
    assert simhash.text_fingerprint(b"a a a a a a") == simhash.text_fingerprint(b"A a a a")
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(b"\n") == 0


def test_mix_meets_targets(spark, docs):
    mix = mixing.mix_sources(docs, slot_words=500)
    taken = {r.doc_id: r.w for r in mix.pieces.groupBy("doc_id").agg(F.sum("words").alias("w"))
             .collect()}
    sources = mix.sources.orderBy("source_no").collect()
    assert [r.source for r in sources] == ["s0", "s1", "s2", None]
    total = sum(r.source_size for r in sources)
    assert sum(r.target for r in sources) == pytest.approx(1.5 * total)
    by_source = {r.source_no: r.w for r in mix.pieces.groupBy("source_no")
                 .agg(F.sum("words").alias("w")).collect()}
    for r in sources:
        assert r.target <= 2 * r.source_size
        assert by_source.get(r.source_no, 0) == pytest.approx(r.target, abs=1)
    sizes = {r.doc_id: r.n for r in mix.documents.groupBy("doc_id").agg(F.sum("size").alias("n"))
             .collect()}
    assert all(taken[i] <= 2 * sizes[i] for i in taken)
    again = mixing.mix_sources(docs, slot_words=500).pieces
    assert sorted(mix.pieces.collect(), key=str) == sorted(again.collect(), key=str)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_piece_round_trip_and_best_scores(spark, docs):
    found = pieces.encode_texts(docs, pieces.model_path()).collect()
    assert sorted(r.decoded for r in found) == sorted(r.text or "" for r in docs.collect())
    encoder = pieces.WordEncoder(pieces.load_pieces(pieces.model_path()))
    scores = encoder.pieces.scores
    for word in ["▁unbelievable", "▁▁a", "inthe", "▁x"]:
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[s] + scores[word[s:end]][1] for s in range(end)
                            if word[s:end] in scores))
        by_id = dict(scores.values())
        assert sum(by_id[i] for i in encoder.best_pieces(word)) == pytest.approx(best[-1])


def test_secrets_match_patterns_and_find_random_strings(spark):
    rng = random.Random(2)  # every credential here is made up for the test
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(30)]
    loose = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    prose = "ordinary identifiers such as customer account numbers repeat in every sentence here "
    rows = [(i, f'{prose} token = "{h}" é', "s") for i, h in enumerate(hexes)]
    rows += [(50, f"see {loose} there", "s"), (51, None, "s"), (52, "", "s"), (53, prose * 200, "s"),
             (54, "token=short: abcdefghijk AKIA" + "B" * 12 + " password:'12345678'", "s"),
             (55, "internationalisationofeverything", "s")]
    spans = {r.doc_id: [tuple(s) for s in r.spans]
             for r in secret_scan.scan_secrets(table(spark, rows)).collect()}
    at = rows[0][1].index("token")
    assert spans[0] == [(at, 0, at + 49), (at + 9, 2, at + 49)]
    assert spans[50] == [(4, 3, 44)]
    assert spans[54] == [(25, 1, 41), (42, 0, 60)]
    assert all(spans[i] == [] for i in (51, 52, 53, 55))


def test_short_and_grouped_random_strings(spark):
    rng = random.Random(4)  # every credential here is made up for the test
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    keys = [draw(string.ascii_letters + string.digits, 16),
            "-".join(draw(string.ascii_uppercase + string.digits, 5) for _ in range(4)),
            draw(string.ascii_letters + string.digits + "+/", 30) + "=="]
    prose = ("ordinary identifiers such as customer account numbers repeat while quick brown foxes jump "
             "over lazy dogs, vexing 1500 wizards in 2024 ")
    names = ["ordinary-identifiers-such-as", "customer_account_numbers", "1234-5678-1234-5678", "=" * 50_000]
    rows = [(i, f"see {k} there", "s") for i, k in enumerate(keys + names)] + [(99, prose * 200, "s")]
    rows += [(100 + i, f"token = {draw('0123456789abcdef', 40)}", "s") for i in range(30)]
    spans = {r.doc_id: [tuple(s) for s in r.spans]
             for r in secret_scan.scan_secrets(table(spark, rows)).collect()}
    assert [spans[i] for i in range(3)] == [[(4, 3, 4 + len(k))] for k in keys]
    assert all(spans[i] == [] for i in (3, 4, 5, 6, 99))


def test_repeated_passages_go_and_short_lines_stay(spark):
    long, other = "Some words " * 30, "Different words " * 30
    rows = [(0, "Title", "s"), (1, f"Start\n{long}\nend", "s"), (2, f"Title\n{long.upper()}\nnew\n{other}", "s"),
            (3, f"{other}\n{other}", "s"), (4, None, "s"), (5, "", "s"), (None, long, "s")]
    found = {r.doc_id: (r.text, [tuple(x) for x in r.removed])
             for r in line_dedup.remove_repeats(table(spark, rows)).collect()}
    assert found[1] == (rows[1][1], []) and found[None] == (long, [])
    assert found[2] == (f"Title\nnew\n{other}", [(6, 7 + len(long), 1)])
    assert found[3][0] == "" and len(found[3][1]) == 2
    assert found[4] == (None, []) and found[5] == ("", [])


def test_passage_whose_lines_first_occur_in_different_documents(spark):
    lines = [f"{name} " * 20 for name in ("one", "two", "three")]
    rows = [(0, lines[1], "s"), (1, "\n".join(lines), "s"), (2, "\n".join([*lines, "new"]), "s")]
    found = {r.doc_id: r for r in line_dedup.remove_repeats(table(spark, rows)).collect()}
    assert found[1].text == rows[1][1]
    assert found[2].text == "new"
    assert [s.kept_doc_id for s in found[2].removed] == [1, 0, 1]


def test_passage_of_paragraphs_between_blank_lines(spark):
    text = "\n\n".join(f"{name} " * 20 for name in ("one", "two", "three"))
    rows = [(0, text, "s"), (1, f"first\n\n{text}\n \nlast", "s")]
    found = {r.doc_id: r for r in line_dedup.remove_repeats(table(spark, rows)).collect()}
    assert found[0].text == text
    assert found[1].text.split() == ["first", "last"] and len(found[1].removed) == 3


def test_passages_inside_lines_equal_plain_search(spark):
    """Of each passage of over 50 words that an earlier text holds too, most goes; nothing else does."""
    rng = random.Random(6)
    vocabulary = [f"{a}{b}" for a in string.ascii_letters[:26] for b in "aeiou"]

    def prose(words):
        return [rng.choice(vocabulary) + rng.choice([",", ".", ":\n", *[""] * 18]) for _ in range(words)]

    passages = [prose(rng.randint(55, 120)) for _ in range(10)]
    texts = []
    for i in range(120):
        middle = rng.choice(passages) if i % 3 == 0 else prose(30)
        texts.append(" ".join(prose(rng.randint(5, 60)) + middle + prose(rng.randint(5, 60))))
    found = line_dedup.remove_repeats(table(spark, [(i, t, "s") for i, t in enumerate(texts)]))
    seen, shares = set(), []
    for row in sorted(found.collect(), key=lambda r: r.doc_id):
        text = texts[row.doc_id]
        places = [m.start() for m in re.finditer(r"\S+", text)]
        words = text.split()
        grams = [tuple(words[i:i + 51]) for i in range(len(words) - 50)]
        repeated = {i for at, g in enumerate(grams) if g in seen for i in range(at, at + 51)}
        seen.update(grams)
        removed = {i for i, at in enumerate(places) for s in row.removed if s.begin <= at < s.finish}
        assert removed <= repeated and bool(removed) <= bool(repeated)
        assert row.text.split() == [w for i, w in enumerate(words) if i not in removed]
        if repeated:
            shares.append(len(removed) / len(repeated))
    assert len(shares) > 20 and sum(s > 0.5 for s in shares) > 0.9 * len(shares)


def test_quality_and_toxicity_on_held_out_rows(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = labels.filter(quality.held_out(F.col("doc_id"))).select(
        "doc_id", "quality", (F.col("toxic") == 1).alias("abusive"))
    good = quality.score_quality(texts, labels).join(held, "doc_id")
    abuse = toxicity.score_toxicity(texts, labels).join(held, "doc_id")
    share = lambda df, hit: df.agg(F.avg(hit.cast("int"))).first()[0]
    assert share(good, F.col("predicted") == F.col("quality")) > 0.97
    assert share(abuse, F.col("toxic") == F.col("abusive")) > 0.97


def test_empty_tables(spark):
    none, labels = table(spark, []), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for result in (exact_dedup.exact_copies(none), simhash.near_duplicates(none),
                   mixing.mixed_documents(none), pieces.encode_texts(none, pieces.model_path()),
                   quality.score_quality(none, labels), toxicity.score_toxicity(none, labels),
                   secret_scan.scan_secrets(none), line_dedup.remove_repeats(none)):
        assert result.count() == 0
    some = table(spark, [(1, "a text without labels", "s")])
    assert quality.score_quality(some, labels).first().predicted == 1
    assert not toxicity.score_toxicity(some, labels).first().toxic


def test_documents_with_ids_of_their_own_are_not_copied(spark):
    from pathlib import Path

    from reelkit.session import work_root
    copies = lambda: len(list(Path(work_root(spark), "reelkit").glob("*_rows/*")))
    texts = ["one two three", "one  two three", "four five six", None]
    for ids, copied in (([3, 1, 2, 4], 0), ([1, 1, 2, 4], 1), ([None, 1, 2, 4], 1)):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        before = copies()
        for drop in (exact_dedup.drop_exact_copies, simhash.drop_near_duplicates):
            kept = drop(docs).collect()
            assert sorted(r.doc_id for r in kept) == [1, 2, 4]
        assert copies() - before == 2 * copied
