"""Find secrets in texts: known formats, and strings that look random.

Two Markov models of characters, one of random strings and one of ordinary
identifiers, give the likelihood of each long token. Where the random model is
clearly likelier, the token is reported. Everything is column expressions.
"""

from __future__ import annotations

from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.llm.tables import read_documents

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Each kind's pattern, and which matches count.
FORMATS = {
    "assign": (ASSIGNMENT, lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda match: F.length(match) >= 20),
    "hex": (r"[0-9a-f]{24,}", lambda match: F.lit(True)),
}
RANDOM_TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
# Mean log-likelihood ratio per character from which a token is reported.
LEAST_RATIO = 2.5
# Weight, in samples, of a character's overall share against what followed the one before it.
BACKOFF = 5.0
RANDOM_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# Ordinary strings are learned from about this many documents, chosen by a hash
# of their id. Every document is searched.
SAMPLE_DOCUMENTS = 20_000
# Matches placed together in a text.
PORTION = 128
SPAN = "array<struct<kind: string, start: int, stop: int, value: string>>"


def spans(text: Column, kind: str, pattern: str, counts) -> Column:
    """Matches of a pattern, leftmost first and not overlapping, as spans.

    ``start`` and ``stop`` count code points; ``stop`` is exclusive. A match
    begins where the stretches of text before it end.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        stop = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), part["match"].alias("value"))
        found = F.when(part["match"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span)))
        return F.struct(stop.alias("at"), found.alias("found"))

    def place_portion(state: Column, i: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), F.array().cast(SPAN).alias("found"))
        done = F.aggregate(F.slice(parts, i * PORTION + 1, PORTION), begin, place)
        # One element, so that the portion is placed once.
        both = F.transform(F.array(done), lambda d: F.struct(d["at"].alias("at"), F.concat(state["found"], F.array(d["found"])).alias("found")))
        return both[0]

    # Growing a list copies it. Portions keep the lists that grow short.
    placed = F.aggregate(
        F.sequence(F.lit(0), F.floor(F.size(parts) / PORTION).cast("int")),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found")),
        place_portion,
        lambda state: F.flatten(state["found"]),
    )
    return F.when(text.rlike(pattern), F.filter(placed, lambda s: counts(s["value"]))).otherwise(F.array().cast(SPAN))


def known_secrets(text: Column) -> Column:
    """Spans of all known formats, by start and then in the order of ``FORMATS``."""
    found = F.concat(*[spans(text, kind, pattern, counts) for kind, (pattern, counts) in FORMATS.items()])
    return F.when(F.size(found) > 1, in_order(found)).otherwise(found)


def in_order(found: Column) -> Column:
    """Spans by start, then by kind as listed, tokens found by the models last."""
    kinds = F.array(*[F.lit(k) for k in [*FORMATS, "random"]])
    keyed = F.transform(
        found, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s.alias("span"))
    )
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def sample_tokens(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled samples ``(token, is_random)``.

    Values in a known secret format are random; they are gathered from all
    documents. What about ``documents`` documents hold besides is ordinary,
    numbers, dates and names with digits included.
    """
    total = max(1, docs.count())
    share = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, documents / total))
    text = F.coalesce("text", F.lit(""))
    secret = docs.select(F.explode(known_secrets(text)).alias("s"))
    secret = secret.select(F.regexp_extract("s.value", r"([A-Za-z0-9+/_.=-]+)$", 1).alias("token"), F.lit(True).alias("is_random"))
    for pattern, _ in FORMATS.values():
        text = F.regexp_replace(text, pattern, " ")
    ordinary = docs.where(share).select(F.explode(F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("token"))
    return secret.unionByName(ordinary.withColumn("is_random", F.lit(False)))


def digits_alike(token: Column) -> Column:
    """The token with 0 for every digit: which digit it is tells nothing."""
    return F.translate(token, "123456789", "000000000")


def fit_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring printable characters.

    ``samples`` holds ``token`` and ``is_random``. Where a character was seldom
    seen, random strings are taken to go on with any of the ``RANDOM_LETTERS``
    alike, and ordinary ones by how common a character is on its own. Random
    strings are therefore known without a sample of them.
    """
    pairs = (
        samples.where(F.length("token") > 1)
        .select("is_random", digits_alike(F.col("token")).alias("token"))
        .select("is_random", F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, F.lit(2)))).alias("pair"))
        .where(F.col("pair").rlike("^[ -~]{2}$"))
        .groupBy("is_random", "pair")
        .count()
        .collect()  # at most 2 x 95 x 95 rows
    )
    letters = [chr(i) for i in range(32, 127)]
    random, ordinary = ({r.pair: r["count"] for r in pairs if r.is_random == kind} for kind in (True, False))
    follows = Counter()
    for pair, n in ordinary.items():
        follows[pair[1]] += n
    seen = sum(follows.values()) + len(letters)
    alike = {c: (10 if c == "0" else 1) / len(RANDOM_LETTERS) for c in letters}
    usual = {c: (follows[c] + 1) / seen for c in letters}
    chances = []
    for counts, expected in ((random, alike), (ordinary, usual)):
        before = Counter()
        for pair, n in counts.items():
            before[pair[0]] += n
        chances.append({a + b: (counts.get(a + b, 0) + BACKOFF * expected[b]) / (before[a] + BACKOFF) for a in letters for b in letters})
    # Both kinds of strings are joined up by other characters, which tell nothing.
    return [log(chances[0][pair] / chances[1][pair]) if pair.isalnum() else 0.0 for pair in chances[0]]


def random_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per pair of characters of an ASCII token."""
    table = F.from_json(F.lit(str([round(r, 4) for r in ratios])), "array<double>")
    token = digits_alike(token)
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(token) - 1),
        F.lit(0.0),
        lambda sum_, i: sum_
        + F.element_at(table, (F.ascii(F.substring(token, i, F.lit(1))) - 32) * 95 + F.ascii(F.substring(token, i + 1, F.lit(1))) - 31),
    )
    return total / (F.length(token) - 1)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """All secrets of every text.

    Returns ``doc_id``, ``known`` (spans of the known formats) and ``found``
    (those, and tokens of 20 or more characters that the models take for random
    and that overlap no known one, kind ``random``). A null text counts as
    empty. Other columns are left out.
    """
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("known", known_secrets(F.col("text")))
    tokens = spans(F.col("text"), "random", RANDOM_TOKEN, lambda value: random_ratio(value, ratios) >= LEAST_RATIO)
    return known.withColumn("tokens", tokens).select(
        "doc_id",
        "known",
        F.when(F.size("tokens") == 0, F.col("known"))
        .otherwise(
            in_order(
                F.concat(
                    "known",
                    F.filter(
                        "tokens",
                        lambda t: ~F.exists("known", lambda k: (k["start"] < t["stop"]) & (t["start"] < k["stop"])),
                    ),
                )
            )
        )
        .alias("found"),
    )


def run_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every document for secrets, with models fitted on a sample of the documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs, fit_models(sample_tokens(docs)))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind in FORMATS],
        F.sha2(listed("known").cast("binary"), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )
