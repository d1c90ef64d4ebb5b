"""Secrets in texts: known forms, and strings that look random.

Assignments to password-like names, access keys and long hexadecimal runs are
found by their form. Other long tokens go through a battery of randomness tests
on the symbols of the encoding they seem to be in: evenness of the alphabet
(chi-squared), runs above and below its middle, and correlation of neighbours. A
token that passes could still be ordinary text by chance, the more easily the
shorter it is: how easily is judged by its repeated symbols and by how much likelier
it is as a random string than as words, names and numbers. Among tokens of like length the expected share of such mistakes is
held down by the Benjamini-Hochberg rule over all documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylab.session import materialize

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
LEAST_VALUE = 6
KINDS = ("assign", "access", "hex", "random")

# Tokens tested for randomness.
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
HEX, BASE32, BASE64 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# A random string fails one of the three tests by chance about once in 300 times.
WORST_DEVIATION = 3.3
FALSE_DISCOVERIES = 0.01
# In ordinary text two letters are alike this often, and three; the share of its
# letters that are also hexadecimal digits, or fit base 32.
SAME_TWO, SAME_THREE = 0.0667, 0.0059
TEXT_SHARE = {16: 0.3, 32: 0.05, 64: 1.0}
# Letters of ordinary text, in percent, and how upper case, lower case, digits and
# signs follow one another in names, paths and words joined by signs.
LETTERS = dict(zip("etaoinshrdlucmwfgypbvkjxqz", (
    12.7, 9.1, 8.2, 7.5, 7.0, 6.7, 6.3, 6.1, 6.0, 4.3, 4.0, 2.8, 2.8, 2.4, 2.4, 2.2, 2.0, 2.0, 1.9, 1.5, 1.0, 0.8, 0.15, 0.15, 0.1, 0.07)))
FOLLOWS = ((0.5, 0.44, 0.03, 0.03), (0.08, 0.8, 0.04, 0.08), (0.1, 0.1, 0.7, 0.1), (0.2, 0.55, 0.2, 0.05))


def match_spans(text: Column, pattern: str, kind: int) -> Column:
    """Array of (start, kind, end, value): the matches from left to right, counted in characters, end exclusive.

    Positions are summed up in chunks of matches, first over whole chunks and then
    within each, because every step copies the list that it adds to.
    """
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(F.char_length(gap).alias("gap"), F.coalesce(F.char_length(value), F.lit(0)).alias("size"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def chunk_spans(chunk: Column) -> Column:
        return F.aggregate(chunk["parts"], F.struct(chunk["at"].alias("at"), none.alias("spans")), add, lambda state: state["spans"])

    def add_chunk(state: Column, parts: Column) -> Column:
        end = F.aggregate(parts, state["at"], lambda at, part: at + part["gap"] + part["size"])
        return F.struct(end.alias("at"), F.concat(state["chunks"], F.array(F.struct(state["at"].alias("at"), parts.alias("parts")))).alias("chunks"))

    def spans(parts: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(parts))).cast("int")
        cut = F.transform(F.sequence(F.lit(1), F.size(parts), size), lambda first: F.slice(parts, first, size))
        no_chunks = F.filter(F.array(F.struct(F.lit(0).alias("at"), parts.alias("parts"))), lambda _: F.lit(False))
        chunks = F.aggregate(cut, F.struct(F.lit(0).alias("at"), no_chunks.alias("chunks")), add_chunk, lambda state: state["chunks"])
        return F.filter(F.flatten(F.transform(chunks, chunk_spans)), lambda span: span["value"].isNotNull())

    # An array of one binds the parts, which would otherwise be found anew for every chunk.
    return F.when(text.rlike(pattern), F.transform(F.array(parts), spans)[0]).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of the three known forms, by start and kind."""
    assigned = F.filter(match_spans(text, ASSIGNMENT, 0), lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= LEAST_VALUE)
    return F.array_sort(F.concat(assigned, match_spans(text, ACCESS_KEY, 1), match_spans(text, HEX_RUN, 2)))


def _upper_tail(z: Column) -> Column:
    """The probability that a standard normal value exceeds ``z``, to about seven digits."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + 0.3275911 * x)
    rest = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * F.exp(-x * x) / 2
    return F.when(z >= 0, rest).otherwise(1 - rest)


def _text_likelihood(codes: Column) -> Column:
    """How many times likelier base 64 ``codes`` are as ordinary text than as a random string.

    Text falls below a value p with a probability of p at most, so the ratio,
    held to 1, serves as the probability of taking text for random.
    """
    kinds = [0] * 26 + [1] * 26 + [2] * 10 + [3] * 2
    shares = [LETTERS[c.lower()] / sum(LETTERS.values()) if c.isalpha() else 0.1 if c.isdigit() else 0.5 for c in BASE64]
    symbol = F.array(*[F.lit(math.log(64 * share)) for share in shares])
    kind = F.array(*[F.lit(k) for k in kinds])
    follows = F.array(*[F.lit(math.log(share)) for row in FOLLOWS for share in row])
    steps = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, 2, F.size(codes)),
                       lambda a, b: F.get(follows, F.get(kind, a) * 4 + F.get(kind, b)))
    total = F.aggregate(F.concat(F.transform(codes, lambda c: F.get(symbol, c)), steps), F.lit(math.log(1 / 4)), lambda a, x: a + x)
    return F.exp(F.least(total, F.lit(0.0)))


def randomness_tests(tokens: DataFrame) -> DataFrame:
    """Adds to each ``value``: n, alphabet, the deviations of the three tests, and the probability that text looks as even."""
    hexadecimal = F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$")
    base32 = F.col("value").rlike("^[A-Z2-7]+$")
    # One letter case, one value for each symbol, whatever the encoding.
    plain = F.when(hexadecimal, F.lower("value")).otherwise(F.translate("value", "-_", "+/"))
    alphabet = F.when(hexadecimal, HEX).when(base32, BASE32).otherwise(BASE64)
    coded = (tokens.withColumn("alphabet", F.char_length(alphabet)).withColumn("symbols", alphabet)
             .withColumn("letters", F.split(plain, "")).withColumn("n", F.size("letters").cast("double"))
             .withColumn("codes", F.transform("letters", lambda c: F.instr(F.col("symbols"), c) - 1)))
    per_symbol = F.transform(F.array_distinct("codes"), lambda s: F.size(F.filter("codes", lambda c: c == s)).cast("double"))
    counted = (coded.withColumn("squares", F.aggregate(per_symbol, F.lit(0.0), lambda a, c: a + c * c))
               .withColumn("mean", F.aggregate("codes", F.lit(0.0), lambda a, c: a + c) / F.col("n"))
               .withColumn("high", F.transform("codes", lambda c: (c * 2 >= F.col("alphabet")).cast("int")))
               .withColumn("highs", F.aggregate("high", F.lit(0.0), lambda a, c: a + c)))
    neighbours = F.zip_with(F.slice("codes", F.lit(1), F.size("codes") - 1), F.slice("codes", 2, F.size("codes")),
                            lambda a, b: (a - F.col("mean")) * (b - F.col("mean")))
    changes = F.zip_with(F.slice("high", F.lit(1), F.size("high") - 1), F.slice("high", 2, F.size("high")), lambda a, b: (a != b).cast("int"))
    sums = (counted.withColumn("products", F.aggregate(neighbours, F.lit(0.0), lambda a, c: a + c))
            .withColumn("spread", F.aggregate("codes", F.lit(0.0), lambda a, c: a + (c - F.col("mean")) * (c - F.col("mean"))))
            .withColumn("runs", F.aggregate(changes, F.lit(1.0), lambda a, c: a + c)))
    n, free = F.col("n"), F.col("alphabet") - 1.0
    chi = F.col("alphabet") * F.col("squares") / n - n
    cube = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    twice = 2 * F.col("highs") * (n - F.col("highs"))
    runs = (F.col("runs") - twice / n - 1) / F.sqrt(twice * (twice - n) / (n * n * (n - 1)))
    pairs = n * (n - 1) / 2
    alike = (F.col("squares") - n) / 2
    by_text = F.sqrt(pairs * (SAME_TWO * (1 - SAME_TWO) + 2 * (n - 2) * (SAME_THREE - SAME_TWO ** 2)))
    # Either sign of randomness suffices; two chances to err double the probability.
    by_symbols = F.least(F.lit(1.0), 2 * F.least(_upper_tail((pairs * SAME_TWO - alike - 0.5) / by_text), _text_likelihood(F.col("codes"))))
    share = F.when(F.col("alphabet") == 16, TEXT_SHARE[16]).when(F.col("alphabet") == 32, TEXT_SHARE[32]).otherwise(TEXT_SHARE[64])
    return sums.select(
        *tokens.columns, "n", "alphabet", cube.alias("evenness"),
        F.when((twice > n) & (n > 1), runs).otherwise(F.lit(99.0)).alias("runs"),
        F.when(F.col("spread") > 0, F.col("products") / F.col("spread") * F.sqrt(n)).otherwise(F.lit(99.0)).alias("correlation"),
        (F.pow(share, n) * F.when(share < 1, 1.0).otherwise(by_symbols)).alias("p_text"))


def random_tokens(tokens: DataFrame) -> DataFrame:
    """The tokens that pass every test and are significant among all tokens of like length."""
    tested = materialize(randomness_tests(tokens).withColumn("like_length", F.floor(F.log2("n"))), "tested-tokens")
    # Probabilities are rounded up to steps of a tenth of a power of ten, so each length needs few rows.
    step = F.greatest(F.lit(-3000), F.ceil(F.log10(F.greatest("p_text", F.lit(1e-300))) * 10))
    tested = tested.withColumn("step", step)
    counts = tested.groupBy("like_length", "step").agg(F.count("*").alias("found"))
    length = Window.partitionBy("like_length")
    limits = (counts.withColumn("up_to", F.sum("found").over(length.orderBy("step"))).withColumn("all", F.sum("found").over(length))
              .where(F.pow(F.lit(10.0), F.col("step") / 10) <= FALSE_DISCOVERIES * F.col("up_to") / F.col("all"))
              .groupBy("like_length").agg(F.max("step").alias("last_step")))
    passed = (F.col("evenness") < WORST_DEVIATION) & (F.abs("runs") < WORST_DEVIATION) & (F.abs("correlation") < WORST_DEVIATION)
    return tested.where(passed).join(F.broadcast(limits), "like_length").where("step <= last_step").select(tokens.columns)


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``known`` and ``secrets``, arrays of (start, kind, end), by start and kind.

    ``known`` holds the three known forms; ``secrets`` adds random tokens (kind 3)
    that touch none of them. Positions count characters, the end exclusive. NULL
    and blank texts have none; repeated rows are reported each.
    """
    found = materialize(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", known_secrets(F.col("text")).alias("known"),
        match_spans(F.col("text"), TOKEN, 3).alias("tokens")), "secret-spans")
    apart = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    tokens = found.select("row", F.inline(apart))
    random = (random_tokens(tokens).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("random")))
    known = F.transform(F.coalesce("known", F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")),
                        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return (found.join(random, "row", "left").select("doc_id", known.alias("known"), "random")
            .select("doc_id", "known", F.array_sort(F.concat("known", F.coalesce("random", F.array().cast("array<struct<start:int,kind:int,end:int>>")))).alias("secrets")))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

