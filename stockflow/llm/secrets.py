"""Secret scans: known formats, and character Markov models for random strings of any format.

Two first-order Markov models of characters, one of random strings and one of ordinary
identifiers, are counted from labelled tokens. A token whose log-likelihood ratio between the
two is high enough is reported as a secret.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.common import bound, constant_doubles, table

# kind -> pattern, group that holds the secret, least characters of that group. The look-arounds
# change no match: they only keep the scan from trying every character as a start.
KNOWN = {
    "assign": (
        r"""(?=[PSTApsta])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
# Tokens that the Markov models judge. Shorter ones hold too little evidence.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
# What no token has that is made of words and numbers joined by signs, as in aWord_of-Words2/2024: a digit
# before a letter, many digits right after one, and capitals elsewhere than at a word's start or throughout it.
UNLIKE_WORDS = r"[0-9][A-Za-z]|[A-Za-z][0-9]{5}|[a-z][A-Z](?![a-z]{2})|[A-Z]{2}[a-z]"
RANDOM = "random"
MASK = "[SECRET]"
SPANS = "array<struct<start:int,end:int,kind:string>>"
#: Appending copies an array, so long ones are built from parts of this many elements.
PART = 128
#: Finding a place in a text walks there from its start, so long texts are cut into pieces of 2^12 code points.
PIECE_BITS = 12


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def long_enough(match: Column, pattern: str, group: int, least: int) -> Column:
    return F.length(F.regexp_extract(match, pattern, group) if group else match) >= least


def fold_parts(n: Column, items: str, step: Callable[[Column, Column], Column]) -> Column:
    """Fold ``step`` over 0 to ``n`` - 1 with a state of ``at``, from 0, and ``items``, an array that grows."""
    def part(state: Column, first: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(items).alias("items"))
        done = F.aggregate(F.sequence(first, F.least(first + PART, n) - 1), start, step)
        return bound(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["parts"], F.array(d["items"])).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{items}>").alias("parts"))
    whole = F.aggregate(F.sequence(F.lit(0), n - 1, F.lit(PART)), start, part)
    return bound(whole, lambda w: F.struct(w["at"].alias("at"), F.flatten(w["parts"]).alias("items")))


def touches(span: Column, others: Column) -> Column:
    """Whether a span overlaps one of ``others``, which are in order and do not overlap each other."""
    # the last one that starts before the span's end, by binary search; its end is the greatest of theirs
    steps = F.array(*(F.lit(1 << bit) for bit in range(27, -1, -1)))
    last = F.aggregate(steps, F.lit(-1), lambda at, s: F.when(F.get(others, at + s)["start"] < span["end"], at + s).otherwise(at))
    return bound(last, lambda i: (i >= 0) & (F.get(others, i)["end"] > span["start"]))


def match_spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Spans of a pattern's matches for which ``keep`` is true, as ``(start, end, kind)``.

    Offsets are code points, the end exclusive. Splitting by the pattern gives the text between
    matches, so a running sum over both gives every match its place. Most texts have no match to
    keep; they are not split.
    """
    def placed(found: Column, gaps: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            begin = state["at"] + F.length(F.get(gaps, i))
            end = begin + F.length(F.get(found, i)["text"])
            span = F.array(F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind")))
            spans = F.when(F.get(found, i)["keep"], F.concat(state["items"], span)).otherwise(state["items"])
            return F.struct(end.alias("at"), spans.alias("items"))

        return fold_parts(F.size(found), SPANS, step)["items"]

    matches = F.transform(find_all(text, pattern), lambda m: F.struct(m.alias("text"), keep(m).alias("keep")))
    return bound(matches, lambda found: F.when(
        F.exists(found, lambda m: m["keep"]), bound(F.split(text, pattern, -1), lambda gaps: placed(found, gaps))
    ).otherwise(no_spans()))


def labelled_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Tokens of all texts with a label: ``secret`` is true for values of the known formats.

    Ordinary identifiers are the long tokens made of words and numbers that touch no match of a known
    format. All others may be secrets of an unknown format, so they get no label.
    """
    value = F.col(text)

    def secrets(pattern: str, group: int, least: int) -> Column:
        kept = F.filter(find_all(value, pattern), lambda m: long_enough(m, pattern, group, least))
        return F.transform(kept, lambda m: F.regexp_extract(m, pattern, group)) if group else kept

    # matches with all of the tokens that they begin and end in
    touched = "|".join(f"(?:{pattern})" for pattern, _, _ in KNOWN.values())
    touched = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]*?(?:{touched})[A-Za-z0-9+/_=-]*"
    rows = docs.where(value.isNotNull()).select(value.alias("text"), F.concat(*(secrets(*k) for k in KNOWN.values())).alias("known"))
    rest = F.when(F.size("known") > 0, F.regexp_replace("text", touched, " ")).otherwise(F.col("text"))
    ordinary = F.filter(F.array_distinct(find_all(rest, TOKEN)), lambda t: ~t.rlike(UNLIKE_WORDS))
    labelled = F.concat(
        F.transform("known", lambda v: F.struct(v.alias("token"), F.lit(True).alias("secret"))),
        F.transform(ordinary, lambda v: F.struct(v.alias("token"), F.lit(False).alias("secret"))),
    )
    return rows.select(F.inline(labelled))


def character_pairs(token: Column) -> Column:
    """Cells of a 128 x 128 table, one for each pair of neighbouring ASCII characters."""
    pairs = F.regexp_extract_all(token, F.lit(r"(?=([\x00-\x7F]{2}))"), F.lit(1))
    return F.transform(pairs, lambda p: F.ascii(p) * 128 + F.ascii(F.substring(p, 2, 1)))


def train_markov_ratio(labelled: DataFrame, token: str = "token", secret: str = "secret", smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of every character transition, secret against ordinary.

    Counts over all labelled tokens; what reaches the driver is at most two counts for each of
    16,384 transitions. Without labelled tokens every ratio is zero and nothing is reported.
    """
    rows = labelled.where(F.col(token).isNotNull() & F.col(secret).isNotNull())
    cells = rows.select(F.explode(character_pairs(F.col(token))).alias("cell"), F.col(secret).alias("secret")).groupBy("cell").agg(
        F.count_if("secret").alias("yes"), F.count_if(~F.col("secret")).alias("no")
    )
    counts = {r["cell"]: (r["yes"], r["no"]) for r in cells.collect()}
    after, characters = [[0] * 128, [0] * 128], [[0] * 128, [0] * 128]
    for cell, both in counts.items():
        for label in (0, 1):
            after[label][cell // 128] += both[label]
            characters[label][cell % 128] += both[label]

    def log_p(cell: int, label: int) -> float:
        # a rare transition falls back on how frequent its second character is, out of the 65 of a token
        share = (characters[label][cell % 128] + smoothing) / (sum(characters[label]) + 65 * smoothing)
        return math.log((counts.get(cell, (0, 0))[label] + share) / (after[label][cell // 128] + 1))

    return [log_p(cell, 0) - log_p(cell, 1) for cell in range(128 * 128)]


def secret_spans(text: Column, ratios: list[float], least: float = 12.0) -> Column:
    """The spans of a text, in order: ``known``, one array for each known format, and ``random``.

    A token is ``random`` if its transitions' summed log-likelihood ratio is at least ``least``
    (12: the evidence is e^12 to 1), whether or not it touches a known format. A null text has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    known = [match_spans(text, kind, k[0], lambda m, k=k: long_enough(m, *k)) for kind, k in KNOWN.items()]
    table_ = constant_doubles(ratios)
    evidence = lambda token: F.aggregate(character_pairs(token), F.lit(0.0), lambda s, c: s + F.get(table_, c))
    return F.struct(F.array(*known).alias("known"), match_spans(text, RANDOM, TOKEN, lambda m: evidence(m) >= least).alias("random"))


def scan_secrets(docs: DataFrame, ratios: list[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find secrets in whole texts; one row per input row: ``key``, ``spans``.

    ``spans`` is an array of ``(start, end, kind)`` in code points, the end exclusive, by start
    and then in the order assign, access, hex, random. Empty and null texts have no spans.
    """
    found = docs.select(F.col(key), secret_spans(F.col(text), ratios).alias("found"))
    extra = F.filter("found.random", lambda r: ~F.exists("found.known", lambda spans: touches(r, spans)))
    return found.select(key, by_place(F.concat(F.flatten("found.known"), extra)).alias("spans"))


def by_place(spans: Column) -> Column:
    rank = F.create_map(*(F.lit(x) for i, k in enumerate([*KNOWN, RANDOM]) for x in (k, i)))
    ranked = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def between(pieces: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` of a text that was cut into pieces."""
    first = F.shiftright(start, PIECE_BITS)
    near = F.array_join(F.slice(pieces, first + 1, F.shiftright(end, PIECE_BITS) - first + 1), "")
    return F.substring(near, start - F.shiftleft(first, PIECE_BITS) + 1, end - start)


def mask_secrets(text: Column, spans: Column) -> Column:
    """The text with each run of overlapping spans replaced by one mask."""
    # keep spans that end after all earlier ones; cut each at the end of the one before
    def hide(pieces: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            s = F.get(spans, i)
            part = F.array(between(pieces, state["at"], s["start"]), F.lit(MASK))
            return F.struct(
                F.greatest(state["at"], s["end"]).alias("at"),
                F.when(s["start"] >= state["at"], F.concat(state["items"], part)).otherwise(state["items"]).alias("items"),
            )

        return fold_parts(F.size(spans), "array<string>", step)

    masked = bound(bound(find_all(text, f"(?s).{{1,{1 << PIECE_BITS}}}"), hide), lambda done: F.concat(
        F.array_join(done["items"], ""), F.substring(text, done["at"] + 1, F.length(text))
    ))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans as text, a digest of the known ones."""
    docs = table(spark, data_dir, "documents")
    ratios = train_markov_ratio(labelled_tokens(docs))
    found = scan_secrets(docs, ratios)
    known = F.filter("spans", lambda s: s["kind"] != RANDOM)
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KNOWN]
    return found.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
