"""Remove lines that nearly repeat an earlier line of the corpus.

A line is the set of its words, and two lines match when the Jaccard
similarity of their sets reaches ``least``. This is an exact set-similarity
join. Words are put in order of rarity, and two sets that match are bound to
share two neighbouring words near the start of that order (prefix filter). Only
lines with such a pair in common are compared, if their numbers of words
(length filter) and the parities of their words by hash (bitmap filter) still
allow the wanted similarity.

One earlier line that matches is enough for a line to go. So lines are never
joined into pairs: a semi-join asks for each line whether the lines that share a
pair of words hold a match, and stops at the first. Large groups of near copies
then make no more rows than they have lines. Lines that the first part of the
pairs settles are not looked up again in the others.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.storage import as_given, keyed_texts, only_result_stays, put_away, stored

SIMILARITY = 0.8
# Shorter lines ("Yes.", headings) repeat by chance and stay.
LEAST_WORDS = 5
# Words are counted by a hash with so many values; the counts only order the words. With fewer values than a
# corpus has words, rare words look as frequent as others, and many more lines seem to share a rare pair.
CELLS = 1 << 17
# Pairs of words are dealt into so many parts, handled one after another, so that only one part's shuffle takes disk at a time.
PARTS = 4
SPACES = r"[\x20\x09-\x0D]+"

_PLACE = ["id", "at"]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def _rarity(texts: DataFrame) -> Column:
    """An array with a number from 0 to 255 for each hash value, higher for more frequent words."""
    counts = (texts.select(F.explode(F.split("text", SPACES)).alias("word"))
              .groupBy(F.hash("word").bitwiseAND(F.lit(CELLS - 1)).alias("cell")).count().collect())
    ranks = [0] * CELLS
    for row in counts:
        ranks[row["cell"]] = min(255, 6 * row["count"].bit_length())
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<bigint>")


def _lines(texts: DataFrame) -> DataFrame:
    """(id, at, line) of each line of each text; ``at`` holds the position in its upper half and the text's mark in its lower."""
    lines = texts.select("id", "mark", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return lines.select("id", (F.shiftleft(F.col("pos").cast("long"), 32) + F.col("mark") + F.lit(2**31)).alias("at"), "line")


def _word_sets(texts: DataFrame, least_words: int) -> DataFrame:
    """(line_hash, place, words, bits): each different line once, at its earliest place, rarest words first."""
    rarity = _rarity(texts)

    def ordered(word: Column) -> Column:
        number = F.hash(word)
        # Numbers that cannot be null are sorted without an object for each.
        rank = F.coalesce(F.get(rarity, number.bitwiseAND(F.lit(CELLS - 1))), F.lit(0).cast("bigint"))
        return F.shiftleft(rank, 32) + number.cast("bigint") + F.lit(2**31)

    numbers = F.sort_array(F.array_distinct(F.transform(_words(F.col("line")), ordered)))
    first = (_lines(texts).groupBy(F.xxhash64("line").alias("line_hash"))
             .agg(F.min(F.struct(*_PLACE)).alias("place"), F.first("line").alias("line")))
    # A bit for each remainder of the words by 64: whether an odd number of words has it.
    bits = F.aggregate("words", F.lit(0).cast("bigint"), lambda x, w: x.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), w.bitwiseAND(F.lit(63)))))
    return (first.where(F.size(_words(F.col("line"))) >= least_words)
            .select("line_hash", "place", F.transform(numbers, lambda x: (x.bitwiseAND(F.lit(2**32 - 1)) - F.lit(2**31)).cast("int")).alias("words"))
            .withColumn("bits", bits))


def _pair_keys(sets: DataFrame, least: float, part: int) -> DataFrame:
    """(key, place, n, bits): the pairs of neighbouring words that a matching line must share one of.

    Only keys of the given part, of ``PARTS``.
    """
    n = F.size("words")
    # At most (1 - least) of the words of two matching lines belong to one line only, and each of
    # these parts two neighbours at most; so twice as many words and two more hold a common pair.
    last = F.least(n, F.ceil(F.lit(2 * (1 - least)) * n + 1e-9).cast("int") + 2)
    pairs = F.transform(F.slice("words", 1, F.greatest(last - 1, F.lit(1))), lambda word, i: F.hash(word, F.get("words", i + 1)))
    wanted = F.filter(pairs, lambda key: F.pmod(key, F.lit(PARTS)) == part)
    return sets.select("place", n.alias("n"), "bits", F.explode(wanted).alias("key"))


def _possible(least: float) -> Column:
    """Whether sets of n and m words can be similar enough by their sizes and the parities of their words."""
    n, m = F.col("n"), F.col("m")
    return ((F.least(n, m) >= F.lit(least) * F.greatest(n, m) - 1e-6)
            & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= F.lit((1 - least) / (1 + least)) * (n + m) + 1e-6))


def _others(members: DataFrame) -> DataFrame:
    """``members`` under the names that they have as the earlier lines of a comparison."""
    names = {"key": "other_key", "id": "other_id", "at": "other_at", "n": "m", "bits": "other_bits", "words": "other_words"}
    return members.select(*[F.col(c).alias(names[c]) for c in members.columns])


def _earlier(least: float) -> Column:
    """Whether the other line of a key comes earlier and may be similar enough."""
    return ((F.col("key") == F.col("other_key")) & _possible(least)
            & ((F.col("other_id") < F.col("id")) | ((F.col("other_id") == F.col("id")) & (F.col("other_at") < F.col("at")))))


@only_result_stays
def _members(sets: DataFrame, gone: DataFrame, least: float, part: int) -> DataFrame:
    """(key, id, at, n, bits) of one part: lines that are not yet ``gone`` and may match an earlier line of the key, and all that may match those."""
    keys = _pair_keys(sets, least, part).select("key", "place.id", "place.at", "n", "bits")
    shared = stored(keys.withColumn("lines", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("lines > 1").drop("lines"), "line-pairs")
    hopeful = stored(shared.join(gone, _PLACE, "left_anti").join(_others(shared), _earlier(least), "left_semi"), "line-hopeful")
    return stored(shared.join(_others(hopeful), (F.col("key") == F.col("other_key")) & _possible(least), "left_semi"), "line-members")


@only_result_stays
def _similar(members: DataFrame, words: DataFrame, gone: DataFrame, least: float) -> DataFrame:
    """(id, at) of the lines, not yet ``gone``, that have a similarity of ``least`` or more to an earlier line of a common key."""
    members = stored(members.join(words, _PLACE), "line-compared")
    similar = F.size(F.array_intersect("words", "other_words")) >= F.lit(least / (1 + least)) * (F.col("n") + F.col("m")) - 1e-9
    found = members.join(gone, _PLACE, "left_anti").join(_others(members), _earlier(least) & similar, "left_semi")
    return stored(found.select(*_PLACE).distinct(), "line-matches")


@only_result_stays
def _matched(parts: list[DataFrame], sets: DataFrame, gone: DataFrame, least: float) -> DataFrame:
    """``gone`` and the lines that match an earlier one in any of ``parts``, looked up one after another."""
    # Few lines are members, so the words of the others are left out.
    wanted = stored(reduce(DataFrame.union, parts).select(*_PLACE).distinct(), "line-wanted")
    words = stored(sets.select("place.id", "place.at", "words").join(wanted, _PLACE, "left_semi"), "line-words")
    for members in parts:
        gone = gone.union(_similar(members, words, gone, least))
    return stored(gone, "line-gone")


@only_result_stays
def repeated_lines(texts: DataFrame, least: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """(line_hash, place) of each different line with ``least_words`` words or more.

    ``place`` is the only place where the line stays, null if it stays nowhere.
    ``texts`` are those of ``keyed_texts``.
    """
    sets = stored(_word_sets(texts, least_words), "line-sets")
    gone = sets.select("place.*").where(F.lit(False))
    for parts in ([0], range(1, PARTS)):
        gone = _matched([_members(sets, gone, least, part) for part in parts], sets, gone, least)
    gone = gone.select(F.struct(*_PLACE).alias("place"), F.lit(True).alias("gone"))
    return stored(sets.select("line_hash", "place").join(gone, "place", "left").select(
        "line_hash", F.when(F.col("gone").isNull(), F.col("place")).alias("place")), "line-places")


@only_result_stays
def _removals(texts: DataFrame, least: float, least_words: int) -> DataFrame:
    """(_id, _mark, _gone): the positions of the lines that each text loses."""
    kept = repeated_lines(texts, least, least_words)
    at = _lines(texts).select(*_PLACE, F.xxhash64("line").alias("line_hash"))
    mark = (F.col("at").bitwiseAND(F.lit(2**32 - 1)) - F.lit(2**31)).cast("int")
    return stored(at.join(kept, "line_hash").where(F.col("place").isNull() | (F.col("place") != F.struct(*_PLACE)))
                  .groupBy(F.col("id").alias("_id"), mark.alias("_mark"))
                  .agg(F.collect_set(F.shiftright("at", 32).cast("int")).alias("_gone")), "line-removals")


def remove_repeated_lines(docs: DataFrame, least: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the lines that match an earlier line of the corpus.

    Lines are parted by a newline. The order is that of doc_id (null first),
    then of the lines in a text. A line with ``least_words`` words or more goes
    if any earlier line, kept or not, has a similarity of ``least`` or more.
    Adds n_lines and n_removed (long); null and empty texts stay as they are.
    Rows that repeat both doc_id and text count as one place and stay alike.
    """
    if not 0.75 <= least <= 1:
        raise ValueError("least must lie between 0.75 and 1, where a common pair of words is certain")
    gone = _removals(keyed_texts(docs).where("text IS NOT NULL"), least, least_words)
    lines, removed = F.split("text", "\n"), F.coalesce("_gone", F.array().cast("array<int>"))
    rest = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(removed, i)), "\n")
    keyed = put_away(docs, "doc_id", "text").withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)), "_mark": F.hash("text")})
    out = keyed.join(gone, ["_id", "_mark"], "left").select(
        "doc_id", "_others", F.when(F.size(removed) > 0, rest).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"), F.size(removed).cast("long").alias("n_removed"))
    given = [c for name, c in zip(docs.columns, as_given(docs, "doc_id", "text")) if name not in ("n_lines", "n_removed")]
    return out.select(*given, "n_lines", "n_removed")
