"""Repeated lines, with a few typing differences allowed, by a segment-partition join.

If two lines differ in at most two edits and one is cut into three segments, at
least one segment stands unchanged in the other, shifted by no more than the
edits allow. Every distinct line is therefore indexed by its length and its three
segments, and looked up by those of its own substrings that could match a segment
of a line as long or slightly shorter. Only lines that share a segment are compared:
first their letter counts, as an edit changes at most two counts by one, and if
those are nearly equal, their texts by edit distance. Both happen while lines are
joined, so that many lines with a common segment leave no rows but their links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylab.llm.components import connected_components
from replaylab.llm.frames import record, unpack
from replaylab.session import materialize

MAX_EDITS = 2
# An edit or two can turn one short line into another, so those match only exactly.
MIN_CHARS = 20
# Frequent and rarer letters, counted to rule out pairs early; lines without them are compared all the same.
COUNTED = "etaoinshrdlu"
RARER = "cmwfgypbvkxj"
# Lines that share a segment are sent to the scan that fetches their texts up to this number;
# beyond it the texts are shuffled to them.
MAX_BROADCAST_LINES = 4_000_000


def lines_of(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no from 0, line, line_id): every line that is not blank, without white space at its ends."""
    return (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
            .select("doc_id", "line_no", F.trim(F.col("raw"), F.lit(" \t\x0b\x0c\r")).alias("line")).where("line <> ''")
            .withColumn("line_id", F.xxhash64("line")))


def _probes(max_edits: int) -> list[tuple[int, int, int]]:
    """(shortfall, segment, shift): where a segment of a line shorter by ``shortfall`` can stand, given the edits left on either side."""
    found = []
    for short in range(max_edits + 1):
        for i in range(max_edits + 1):
            low = max(-i, short - (max_edits - i))
            high = min(i, short + (max_edits - i))
            found += [(short, i, shift) for shift in range(low, high + 1)]
    return found


def _own(probes: list[tuple[int, int, int]]) -> list[int]:
    """Numbers of the probes that are a line's own segments, where others find it."""
    return [n for n, (short, _, shift) in enumerate(probes) if short == shift == 0]


def _segment_key(max_edits: int, short: int, i: int, shift: int) -> Column:
    parts = max_edits + 1
    length = F.col("chars") - short
    width, rest = F.floor(length / parts).cast("int"), length % parts
    start = width * i + F.greatest(F.lit(i) - (parts - rest), F.lit(0)) + 1 + shift
    size = width + F.when(F.lit(i) >= parts - rest, 1).otherwise(0)
    fits = (start >= 1) & (start + size - 1 <= F.col("chars"))
    return F.when(fits, F.xxhash64(length, F.lit(i), F.substring(F.col("line"), start, size)))


def letter_counts(line: Column, letters: str = COUNTED) -> Column:
    """How often each counted letter occurs, in five bits a letter: one more or one less always changes one bit.

    The bits go round a ring of ten states, so the number of bits that differ
    between two lines never exceeds the difference of their counts.
    """
    def ring(letter: str) -> Column:
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        return F.call_function("shiftright", F.lit(0b1111100000), count % 10).bitwiseAND(F.lit(0b11111)).cast("long")
    rings = [F.shiftleft(ring(letter), 5 * i) for i, letter in enumerate(letters)]
    return reduce(Column.bitwiseOR, rings)


def edits_within(a: Column, b: Column, max_edits: int) -> Column:
    """The edit distance of two texts, each whole or as a list of characters; right up to ``max_edits``, and larger than it beyond."""
    distance = F.levenshtein(F.concat_ws("", a), F.concat_ws("", b), max_edits)
    return F.when(distance >= 0, distance).otherwise(max_edits + 1)


def _shared_segments(lines: DataFrame, max_edits: int) -> DataFrame:
    """(key, probe, line_id): the lookups of distinct lines that meet a segment of another line."""
    probes = _probes(max_edits)
    # One row per distinct line, so that a line found in every document is looked up once.
    keys = [_segment_key(max_edits, *p).alias(f"key{n}") for n, p in enumerate(probes)]
    distinct = lines.select("line_id", *keys).groupBy("line_id").agg(*[F.first(f"key{n}").alias(f"key{n}") for n in range(len(probes))])
    found = distinct.select("line_id", F.posexplode(F.array(*[f"key{n}" for n in range(len(probes))])).alias("probe", "key")).where("key IS NOT NULL")
    same_key = Window.partitionBy("key")
    met = (F.min("line_id").over(same_key) < F.max("line_id").over(same_key)) & F.max(F.col("probe").isin(_own(probes))).over(same_key)
    return found.withColumn("met", met).where("met").select("key", "probe", "line_id")


def linked_lines(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(a, b): ids of distinct lines of at least ``min_chars`` characters that differ in 1 to ``max_edits`` edits."""
    lines = lines_of(documents).withColumn("chars", F.char_length("line")).where(F.col("chars") >= max(min_chars, max_edits + 1))
    shared = materialize(_shared_segments(lines, max_edits), "shared-segments")
    wanted = materialize(shared.select("line_id").distinct(), "candidate-lines")
    if wanted.count() <= MAX_BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    texts = materialize(lines.select("line_id", "line").join(wanted, "line_id").groupBy("line_id").agg(F.first("line").alias("line"))
                        .select("line_id", "line", letter_counts(F.col("line")).alias("letters"), letter_counts(F.col("line"), RARER).alias("rarer")), "candidate-texts")
    probes = _probes(max_edits)
    held = shared.join(texts, "line_id")
    a = held.select("key", "probe", F.struct("line_id", "line", "letters", "rarer").alias("a"))
    b = held.where(F.col("probe").isin(_own(probes))).select("key", F.struct("line_id", "line", "letters", "rarer").alias("b"))
    # Lines of equal length look each other up; one direction suffices.
    same_length = sum(short == 0 for short, _, _ in probes)
    once = (F.col("probe") >= same_length) | (F.col("a.line_id") < F.col("b.line_id"))
    apart = sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in ("letters", "rarer"))
    # All in the join's condition, the costly distance last, so that pairs which are not linked never become rows.
    linked = once & F.expr("a.line_id <> b.line_id") & (apart <= 2 * max_edits) & (edits_within(F.col("a.line"), F.col("b.line"), max_edits) <= max_edits)
    return (a.join(b, "key").where(linked)
            .select(F.least("a.line_id", "b.line_id").alias("a"), F.greatest("a.line_id", "b.line_id").alias("b")).distinct())


def line_classes(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line of every document: line_id, doc_id, line_no, copies, links, its class and whether it is ``repeated``.

    ``copies`` counts the places of equal lines, ``links`` the other distinct lines
    within ``max_edits`` edits. Lines connected by links form a class, named by its
    earliest place (class_doc_id, class_line_no); at every other place the line is
    repeated. NULL and blank texts have no lines; a NULL doc_id counts as the
    earliest. An empty table gives an empty result.
    """
    links = materialize(linked_lines(documents, max_edits, min_chars), "line-links")
    degrees = links.select(F.explode(F.array("a", "b")).alias("line_id")).groupBy("line_id").agg(F.count("*").alias("links"))
    components = connected_components(links).withColumnRenamed("node", "line_id")
    place = F.struct("doc_id", "line_no")
    places = materialize(lines_of(documents).select("line_id", "doc_id", "line_no"), "line-places")
    distinct = materialize(places.groupBy("line_id").agg(F.min(place).alias("first"), F.count("*").alias("copies")), "lines")
    linked = materialize(distinct.join(degrees, "line_id").join(components, "line_id"), "linked-lines")
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    classes = linked.join(heads, "component").select("line_id", "links", "head")
    # Written first, so that the places of a very common line can be dealt to several tasks in the last join.
    named = materialize(distinct.join(classes, "line_id", "left").select(
        "line_id", "copies", F.coalesce("links", F.lit(0).cast("long")).alias("links"), F.coalesce("head", "first").alias("head")), "line-classes")
    return places.join(named, "line_id").select(
        "line_id", "doc_id", "line_no", "copies", "links", F.col("head.doc_id").alias("class_doc_id"), F.col("head.line_no").alias("class_line_no"),
        (~place.eqNullSafe(F.col("head"))).alias("repeated"))


def drop_repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with each class of lines left only at its earliest place.

    Blank lines stay. A document whose lines all stand earlier elsewhere keeps an
    empty text. Rows that share a doc_id are cut alike.
    """
    repeated = (line_classes(documents, max_edits, min_chars).where("repeated")
                .groupBy("doc_id").agg(F.collect_set("line_no").alias("cut")).withColumnRenamed("doc_id", "cut_id"))
    joined = (documents.select(record(documents), F.col("doc_id").alias("key"), F.split("text", "\n").alias("lines"))
              .join(repeated, F.col("key").eqNullSafe(F.col("cut_id")), "left"))
    kept = F.array_join(F.filter("lines", lambda line, i: ~F.array_contains("cut", i)), "\n")
    text = F.when(F.col("cut").isNull(), F.col("record.text")).otherwise(kept)
    return unpack(joined, text=text).select(documents.columns)
