"""Periodic runs, source differences and personal data against plain versions on small made-up rows."""

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from reelkit.llm import periodic_runs, personal_data, source_divergence
from tests.helpers import canon

SCHEMA = ("doc_id bigint, text string, lang string, source string, spans string, runs string, "
          "total string, term string")


def table(spark, rows):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(*r, "x", "y", "z", "w") for r in rows], SCHEMA)


def plain_runs(words):
    """Runs found by comparing each word with the one a period later, for every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repeating_words(rng):
    words = []
    while len(words) < rng.choice([0, 5, 40, 120, 400]):
        unit = [f"w{rng.randint(0, rng.choice([1, 2, 40]))}" for _ in range(rng.randint(1, 50))]
        words += (unit * rng.randint(1, 8))[:rng.randint(1, 250)]
    return words


def test_runs_equal_plain_search(spark):
    rng = random.Random(3)
    texts = [" ".join(repeating_words(rng)) for _ in range(60)]
    texts += [None, "", " \n\t ", "a " * 24, "a " * 23, "a b c\n" * 8, "é é " * 30, "x " * 40_000]
    docs = table(spark, [(i % 60, t, "en", "s") for i, t in enumerate(texts)])
    got = periodic_runs.collapse_runs(docs).collect()
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 40_000 else [(0, 40_000, 1)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        expected.append((i % 60, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got) == sorted(expected)


def test_run_summary_prefers_most_periods_then_first(spark):
    text = " ".join(["a b"] * 15 + ["|"] + ["c d"] * 15 + ["|"] + ["e f g"] * 14)
    row = periodic_runs.run_summary(table(spark, [(1, text, "", "")])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 30, 2, 15_000)
    row = periodic_runs.run_summary(table(spark, [(1, None, "", "")])).first()
    assert row[1:6] == (0, None, None, None, None)


def test_no_rows(spark):
    empty = table(spark, [])
    assert periodic_runs.run_summary(empty).count() == 0
    assert source_divergence.source_differences(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0


def test_source_differences_equal_sql(spark):
    rng = random.Random(4)
    words = ["Alpha", "beta", "GAMMA", "straße", "Été", "x1y", "don't", "漢字", "rare"] + list("abcdefgh")
    rows = [(i, " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(1, 60))),
             rng.choice(["en", "en", "de", None, ""]), rng.choice(["s1", "s2", "s2", "Z", None]))
            for i in range(200)]
    rows += [(300, None, "en", "silent"), (301, "only here", "xx", "p"), (302, "", "xx", "q"),
             (5, "beta " * 5000, "en", "s1"), *rows[:3]]
    docs = table(spark, rows)
    got = source_divergence.source_differences(docs)
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    expected = con.execute(source_divergence.SOURCE_DIFFERENCES_SQL)
    assert got.columns == [d[0] for d in expected.description]
    assert canon(got.collect()) == canon(expected.fetchall())


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    spans = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                    "card": 14 <= len(number) <= 19 and luhn(number),
                    "phone": 10 <= len(number) <= 15}[kind]:
                spans.append((match.start(), order, match.end()))
    return sorted(spans)


def test_personal_data_equals_plain_patterns(spark):
    """All addresses and numbers are made up for the test."""
    rng = random.Random(8)
    parts = ["a.b@c.example", "a@b@c.example", "@", "+", "1.2.3.4", "999.1.2.3", "1.2.3.4.5.6.7.8",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199", "é", " ", "\n", "_", ".",
             "x%y@host", "00012.0255.1.1", "7", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300)]
    texts += [None, "", "a" * 200_000, "1 " * 50_000, "1." * 50_000, "a@b" + ".c" * 50_000,
              "+1" + "(" * 50_000]
    rows = personal_data.find_personal_data(
        table(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()
    for row in rows:
        base = [tuple(s) for s in row.spans if s.kind < len(PLAIN)]
        assert [(s, k, e) for s, k, e in base] == plain_spans(texts[row.doc_id]), texts[row.doc_id][:200]


def test_trees_report_what_looks_like_personal_data(spark):
    """Numbers are made up for the test.  One in forty of the last kind lacks a digit."""
    texts = [f"please phone +1 555 010 {1000 + i} soon, order {1000000 + i * 7}" for i in range(400)]
    texts += [f"please phone +1 555 010 {i} soon" for i in range(2)]
    found = personal_data.find_personal_data(
        table(spark, [(i, t, "en", "s") for i, t in enumerate(texts)]), precision=0.9)
    spans = {r.doc_id: [(personal_data.KINDS[s.kind]) for s in r.spans] for r in found.collect()}
    assert all(spans[i] == ["phone"] for i in range(400))


@pytest.mark.parametrize("text, expected", [
    ("mail a@b.example or call +1 555 010 0199.", "mail <email> or call <phone>."), ("none", "none")])
def test_redacted(spark, text, expected):
    """The address and number are made up for the test."""
    docs = table(spark, [(1, text, "en", "s")])
    found = personal_data.find_personal_data(docs).withColumn("text", F.lit(text))
    assert found.select(personal_data.redacted(F.col("text"), F.col("spans"))).first()[0] == expected
