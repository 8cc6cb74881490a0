"""Personal data in texts: addresses, phone and card numbers by pattern, and what looks like them.

Four patterns with a check each name personal data outright.  Two looser ones propose every group
of digits and everything like a mail address, so their spans overlap those of the first four.  Boosted
trees learn from the overlaps which formats and surroundings personal data has.  A proposal that
no pattern confirms is reported where nearly all held-out proposals with such a score are confirmed.

The trees see a few small numbers for each proposal.  Texts are therefore counted by these numbers first,
and the model is trained on the counts, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.tables import bound, stored, totals_before
from reelkit.sources.tables import read_table

_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_LOCAL = r"[A-Za-z0-9._%+-]"
#: Patterns that name personal data, in the order of the report.  Repeats never give characters
#: back, and a match starts where its first repeat does, so long texts take linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns that propose spans for the trees to judge.
PROPOSALS = {
    "address": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9.-]*+[A-Za-z0-9-]",
    "number": r"\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
}
KINDS = [*PATTERNS, *PROPOSALS]
#: What every match of a kind holds, for patterns that are slow to find nothing.
HINTS = {"email": "@", "address": r"@|[(\[]at[)\]]"}
#: Characters before a proposal in which a word such as "phone" is looked for.
CONTEXT = 24
CUE = r"(?i)\b(?:phone|tel|call|fax|mobile|e?-?mail|contact|card|visa|account|address|ip)\b\W*\w*\W*\z"
#: The numbers that describe a proposal, with how many values each has.
FEATURES = {"digits": 20, "groups": 8, "plus": 2, "at": 2, "blank": 2, "dot": 2, "hyphen": 2,
            "bracket": 2, "before": 3, "after": 3, "cue": 2, "kind": 2}
#: Trees of the model, and their depth.
TREES, DEPTH = 12, 4
#: Share of held-out proposals that a pattern must confirm, from the threshold up.
PRECISION = 0.95


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Array of (start, kind, finish, value, before, after) of a pattern's leftmost matches.

    Places count characters and ``finish`` is exclusive.  ``before`` and ``after`` are the characters
    around the match, as far as the matches beside it.
    """
    def placed(values: Column, between: Column) -> Column:
        """Matches with their places, from their values and the texts between them."""
        before, after = F.slice(between, 1, F.size(values)), F.slice(between, 2, F.size(values))
        starts = totals_before(F.zip_with(values, before, lambda v, b: F.length(v) + F.length(b)))
        parts = F.arrays_zip(values.alias("value"), before.alias("before"), after.alias("after"),
                             starts.alias("at"))
        return F.transform(parts, lambda part: bound(
            part["at"] + F.length(part["before"]), lambda start: F.struct(
                start.alias("start"), F.lit(kind).alias("kind"),
                (start + F.length(part["value"])).alias("finish"), part["value"].alias("value"),
                F.right(part["before"], F.lit(CONTEXT)).alias("before"),
                F.left(part["after"], F.lit(1)).alias("after"))))

    found = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                  lambda values: bound(F.split(text, pattern, -1), lambda between: placed(values, between)))
    empty = F.array().cast("array<struct<start: int, kind: int, finish: int, value: string, "
                           "before: string, after: string>>")
    return F.when(text.rlike(HINTS.get(KINDS[kind], pattern)), found).otherwise(empty)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def confirmed(match: Column) -> Column:
    """Whether a match of PATTERNS passes its kind's check."""
    number = digits(match["value"])
    checks = {"ip": match["value"].rlike(rf"\A{_PART}(?:\.{_PART}){{3}}\z"),
              "card": F.length(number).between(14, 19) & F.call_function("luhn_check", number),
              "phone": F.length(number).between(10, 15)}
    passes = F.lit(True)
    for kind, check in checks.items():
        passes = F.when(match["kind"] == KINDS.index(kind), check).otherwise(passes)
    return passes


def described(match: Column) -> Column:
    """The FEATURES of a proposal as one whole number."""
    value, number = match["value"], digits(match["value"])
    beside = lambda c: F.when(c.rlike(r"[\p{L}\p{N}_]"), 1).when(c.rlike("[=:/\"'#]"), 2).otherwise(0)
    values = {
        "digits": F.length(number), "groups": F.size(F.split(value, "[^0-9]+")),
        "plus": value.startswith("+"), "at": value.contains("@"), "blank": value.contains(" "),
        "dot": value.contains("."), "hyphen": value.contains("-"), "bracket": value.contains("("),
        "before": beside(F.right(match["before"], F.lit(1))), "after": beside(match["after"]),
        "cue": match["before"].rlike(CUE), "kind": match["kind"] - len(PATTERNS)}
    code = F.lit(0)
    for name, size in FEATURES.items():
        code = code * size + F.least(values[name].cast("int"), F.lit(size - 1))
    return code


def personal_formats(proposals: DataFrame, precision: float = PRECISION) -> list[int]:
    """Descriptions of proposals that are personal data, judged by boosted trees.

    ``proposals`` has (code, personal, held_out).  The trees learn from those not held out.  The
    threshold is the lowest score from which up the held-out ones are personal often enough;
    without any, nothing is.  There are at most as many descriptions as FEATURES has combinations.
    """
    counts = stored(proposals.groupBy("code").agg(*[
        F.count_if((F.col("held_out") == held) & (F.col("personal") == personal)).alias(name)
        for name, held, personal in (("yes", False, True), ("no", False, False),
                                     ("held_yes", True, True), ("held_no", True, False))]),
        "proposal_counts")
    rest, columns = F.col("code"), []
    for name, size in reversed(FEATURES.items()):
        columns.append((rest % size).cast("double").alias(name))
        rest = F.floor(rest / size)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        counts.select("*", *columns))
    examples = rows.select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("yes").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.col("no").cast("double").alias("weight"))))
        .alias("e")).select("features", "e.*").filter("weight > 0")
    if examples.select("label").distinct().count() < 2:
        return []
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, weightCol="weight", seed=1).fit(examples)
    scored = sorted((-row.probability[1], row.code, row.held_yes, row.held_no) for row in
                    model.transform(rows).select("probability", "code", "held_yes", "held_no").collect())
    threshold, right, wrong = None, 0, 0
    for place, (score, _, yes, no) in enumerate(scored):
        right, wrong = right + yes, wrong + no
        last = place + 1 == len(scored) or scored[place + 1][0] != score
        if last and right and right >= precision * (right + wrong):
            threshold = score
    return [code for score, code, _, _ in scored if threshold is not None and score <= threshold]


def find_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """(doc_id, spans), one row per row of ``docs``: an array of (start, kind, finish), in order.

    ``kind`` is a place in KINDS.  Proposals that overlap a confirmed match or an earlier proposal
    aren't reported again.  A null text counts as empty and has no spans, rows with the same ``doc_id``
    are searched each for itself, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*[matches(text, pattern, kind) for kind, pattern in enumerate(PATTERNS.values())])
    loose = F.concat(*[matches(text, pattern, len(PATTERNS) + kind)
                       for kind, pattern in enumerate(PROPOSALS.values())])
    place = lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"),
                               m["finish"].alias("finish"))
    overlaps = lambda span, spans: F.exists(spans, lambda s: (s["start"] < span["finish"])
                                            & (span["start"] < s["finish"]))
    found = docs.select(
        "doc_id", F.transform(F.filter(base, confirmed), place).alias("base"),
        F.transform(loose, lambda m: F.struct(place(m).alias("span"), described(m).alias("code")))
        .alias("proposals"))
    found = stored(found.withColumn("proposals", F.transform("proposals", lambda p: F.struct(
        p["span"].alias("span"), p["code"].alias("code"),
        overlaps(p["span"], F.col("base")).alias("personal")))), "personal_candidates")

    proposals = found.select((F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("held_out"),
                             F.explode("proposals").alias("_p")).select(
                                 "held_out", "_p.code", "_p.personal")
    codes = F.array(*[F.lit(c) for c in personal_formats(proposals, precision)]).cast("array<int>")
    chosen = F.filter("proposals", lambda p: ~p["personal"] & F.array_contains(codes, p["code"]))
    added = F.aggregate(
        F.array_sort(chosen["span"]), F.array().cast("array<struct<start: int, kind: int, finish: int>>"),
        lambda kept, s: F.when(overlaps(s, kept), kept).otherwise(F.concat(kept, F.array(s))))
    return found.select("doc_id", F.array_sort(F.concat("base", added)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` each, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["finish"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(state: Column, s: Column) -> Column:
        kept = text.substr(state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["finish"]).alias("at"), F.when(
            s["start"] >= state["at"], F.concat(state["out"], kept, F.get(names, s["kind"])))
            .otherwise(state["out"]).alias("out"))

    return F.aggregate(spans, start, replace, lambda s: F.concat(
        s["out"], text.substr(s["at"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: how many each pattern found, a digest of those, and all spans."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id", *[of_kind(i).alias(f"n_{name}") for i, name in enumerate(PATTERNS)],
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))
