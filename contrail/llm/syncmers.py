"""Document fingerprints from closed syncmers, in DataFrame functions only.

A closed syncmer is a run of words whose smallest inner word pair stands at its start or end.
Whether a run is one depends on its own words alone, so a passage has the same anchors in any
context, and their positions can be matched. A document's fingerprint holds all its anchors at the
places of their words; two fingerprints tell which anchors their documents share, and where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources.tables import read_input

RUN_WORDS = 5
RANGES_PER_PARTITION = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body).getItem(0)


def anchors(text: Column, run: int = RUN_WORDS) -> Column:
    """For each word position, the hash of the closed syncmer that begins there, or null.

    A text of fewer words than a run gives the hash of all its words; one without words none.
    """
    words = F.split(F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     ")), " +")

    def chosen(pairs: Column) -> Column:
        def at(pair: Column, i: Column) -> Column:
            inner = [pair, *(F.get(pairs, i + n) for n in range(1, run - 1))]
            closed = F.least(inner[0], inner[-1]) <= F.least(*inner[1:-1])
            # The last pair is a word alone, so a run must end before it.
            return F.when(closed & F.get(pairs, i + run - 1).isNotNull(), F.hash(*inner[::2], inner[-1]))

        return F.when(F.size(pairs) < run, F.array(F.hash(pairs))).otherwise(F.transform(pairs, at))

    hashed = _let(words, lambda w: F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1))))
    return F.when(F.coalesce(F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     ")), F.lit("")) == "", F.array().cast("array<int>")).otherwise(_let(hashed, chosen))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: one comma-separated field for each word, empty where no anchor
    begins, so that splitting it at the commas gives places and anchors back."""
    return F.array_join(fingerprint.cast("array<string>"), ",", "")


def likeness(left: Column, right: Column) -> Column:
    """Share of different anchors in common, from 0 to 1: twice the common ones over the sum of
    both documents' anchors. Two documents without anchors are alike."""
    known = F.struct(*(F.array_compact(F.array_distinct(side)).alias(name) for side, name in ((left, "left"), (right, "right"))))
    return _let(
        known,
        lambda k: F.when(F.size(k["left"]) + F.size(k["right"]) == 0, 1.0).otherwise(
            2.0 * F.size(F.array_intersect(k["left"], k["right"])) / (F.size(k["left"]) + F.size(k["right"]))
        ),
    )


def matches(left: Column, right: Column) -> Column:
    """``word``, ``other``: for each anchor in common, the word positions at which it first begins
    in either document, in order of ``word``."""

    def placed(side: Column, other: bool) -> Column:
        # The first place on the left is sorted last, and so beside the first one on the right.
        entries = F.transform(side, lambda anchor, i: F.struct(anchor.alias("anchor"), F.lit(other).alias("other"), (i if other else -i).alias("at")))
        return F.filter(entries, lambda entry: entry["anchor"].isNotNull())

    def pair(entry: Column, following: Column) -> Column:
        same = (entry["anchor"] == following["anchor"]) & ~entry["other"] & following["other"]
        return F.when(same, F.struct((-entry["at"]).alias("word"), following["at"].alias("other")))

    both = F.sort_array(F.concat(placed(left, False), placed(right, True)))
    return F.sort_array(F.array_compact(_let(both, lambda b: F.transform(b, lambda entry, i: pair(entry, F.get(b, i + 1))))))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>``: the value in the row that follows in order of the whole-number
    column ``key``; the last row is followed by the first.

    Rows are dealt into ranges of nearly equal size, and each range gets a copy of the row
    that begins the next one, so every range finds its answers alone. Rows whose key is null
    are left out.
    """
    rows = rows.where(F.col(key).isNotNull())
    ranges = RANGES_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx(key, [i / ranges for i in range(ranges)]).alias("cuts")).first()["cuts"] or []

    def range_of(starts: list[int]) -> Column:
        """Number of starts after the first that are not above the key, by binary search."""
        steps = [1 << n for n in reversed(range(len(starts).bit_length()))]
        bounds = F.lit(starts[1:]).cast("array<long>") if len(starts) > 1 else F.array().cast("array<long>")
        return F.aggregate(
            F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col(key), at + step).otherwise(at)
        )

    cuts = sorted(set(cuts))
    first_keys = rows.groupBy(range_of(cuts).alias("part")).agg(F.min(key).alias("start")).collect()
    starts = sorted(r["start"] for r in first_keys) or [0]
    part = range_of(starts)
    guest = F.when(F.get(F.lit(starts).cast("array<long>"), F.col("part")) == F.col(key), F.struct(F.pmod(F.col("part") - 1, F.lit(len(starts))).alias("part"), F.lit(1).alias("guest")))
    homes = F.array_compact(F.array(F.struct(F.col("part"), F.lit(0).alias("guest")), guest))
    dealt = rows.withColumn("part", part).withColumn("home", F.explode(homes)).drop("part")
    order = Window.partitionBy("home.part").orderBy("home.guest", key)
    return dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("home.guest = 0").drop("home")


def fingerprints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint, how like it stays when its second half is replaced by the
    beginning of the next document, how like it is to that document, and where the two match."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs.withColumn("fingerprint", anchors(F.col("text"))), "doc_id", ["text", "fingerprint"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half)))
    edited = edited.select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "next_fingerprint", anchors(F.col("edited")).alias("edited_fingerprint"))
    return edited.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written(F.col("fingerprint")).alias("fingerprint"),
        written(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        matches(F.col("fingerprint"), F.col("next_fingerprint")).alias("next_matches"),
    )
