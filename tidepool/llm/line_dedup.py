"""Line deduplication: a segment-partition edit join, in DataFrame operations only.

Lines are compared without the blanks around them.  A line is a repeat when an equal
line, or (from ``MIN_LENGTH`` characters) one within ``max_edits`` character edits,
comes earlier; order is by document id, then by place in the text.  Blank lines are
never repeats.

Near lines are found without comparing pairs: a line cut into ``max_edits + 1``
segments keeps at least one of them whole under ``max_edits`` edits.  Segments are
indexed with the line length and their number; each line looks up the few of its own
substrings that can equal a segment of a line as long or slightly shorter.  Candidates
are verified in two steps: the counts of all letters and of all words at once,
as bits of two numbers, then the edit distance limited to a band of diagonals.

Lines of a large group of near copies all share segments.  So each line is first compared
with the earliest line under each of its segments only; after that, a line with a match is
compared just with lines that come before the match.

Documents that share an id and a text are treated as one and come out alike; null ids
sort last.  A null text has no lines and stays null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.runtime import cut_lineage

MAX_EDITS = 2
MIN_LENGTH = 30
LINES = 10**9  # above the number of lines in any text


def segment_starts(length: Column, parts: int) -> list[tuple[Column, Column]]:
    """(start, size) of each of ``parts`` nearly even segments of a line; starts count from 0."""
    short, longer = F.floor(length / parts).cast("int"), length % parts
    return [(short * i + F.greatest(longer - (parts - i), F.lit(0)), short + (longer >= parts - i).cast("int"))
            for i in range(parts)]


def segment_keys(line: Column, length: Column, max_edits: int) -> list[Column]:
    """Hashes under which a line is indexed: its length, segment number and segment."""
    return [F.xxhash64(length, F.lit(i), F.substring(line, start + 1, size))
            for i, (start, size) in enumerate(segment_starts(length, max_edits + 1))]


def probe_keys(line: Column, length: Column, max_edits: int) -> list[Column]:
    """Hashes under which a line finds lines shorter by 0 to ``max_edits`` characters."""
    keys = []
    for less in range(max_edits + 1):
        for i, (start, size) in enumerate(segment_starts(length - less, max_edits + 1)):
            low = max(-i, less - (max_edits - i))
            high = min(i, less + (max_edits - i))
            keys += [F.xxhash64(length - less, F.lit(i), F.substring(line, start + 1 + move, size))
                     for move in range(low, high + 1)]
    return keys


def text_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line_no, line, place`` of every line that is not blank; ``place`` orders all lines."""
    lines = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    document = (
        F.coalesce("doc_id", F.lit(2**63 - 1)).cast("decimal(19,0)") * F.lit(2**31).cast("decimal(10,0)")
        + F.pmod("text_hash", F.lit(2**31)).cast("decimal(10,0)")).cast("decimal(29,0)")
    place = (document * F.lit(LINES).cast("decimal(10,0)") + F.col("line_no")).cast("decimal(38,0)")
    return lines.withColumn("line", F.trim("line")).where("line <> ''").withColumn("place", place)


def document_at(place: Column) -> Column:
    """The document id in a place; null where the document has none."""
    whole = F.lit(2**31).cast("decimal(10,0)") * F.lit(LINES).cast("decimal(10,0)")
    return F.nullif(F.floor((place - F.pmod(place, whole)) / whole).cast("long"), F.lit(2**63 - 1))


def letter_parity(line: Column) -> Column:
    """For each of 64 classes of characters, one bit: whether the line holds an odd number of them.

    An edit changes the count of two classes at most, so it flips at most two bits.
    """
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, char: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(char) % 64)))


def word_parity(line: Column) -> Column:
    """The same for 64 classes of words; an edit changes, joins or splits words and flips at most three bits."""
    return F.aggregate(F.split(line, " "), F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(word), F.lit(64)))))


def lines_with_partner(documents: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """``line_hash`` of every line that shares a segment with a different line; each line counts once, whatever its partners."""
    line, length = F.col("line"), F.col("length")
    own = {f"own_{i}": key for i, key in enumerate(segment_keys(line, length, max_edits))}
    sought = {f"sought_{i}": key for i, key in enumerate(probe_keys(line, length, max_edits))}
    # The keys of a line are shorter than the line, so equal lines are brought together by keys instead of texts.
    distinct = text_lines(documents).select("line", F.length("line").alias("length")).where(length >= min_length).select(
        F.xxhash64("line").alias("hash"), *(key.alias(name) for name, key in (own | sought).items())).distinct()
    index = distinct.select("hash", F.explode(F.array(*own)).alias("key"))
    probe = distinct.select("hash", F.explode(F.array(*sought)).alias("key"))
    # Both joins name their columns alike, so that each side is shuffled once for the two of them.
    return reduce(DataFrame.union, (
        x.alias("x").join(y.alias("y"), F.expr("x.key = y.key and x.hash <> y.hash"), "left_semi").select(F.col("hash").alias("line_hash"))
        for x, y in ((index, probe), (probe, index)))).distinct()


def line_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """``hash, place``, the parities and the segment keys of ``lines (line_hash, place, line)``."""
    line, length = F.col("line"), F.length("line")
    return lines.select(
        F.col("line_hash").alias("hash"), "place", letter_parity(line).alias("letters"), word_parity(line).alias("words"),
        F.array(*segment_keys(line, length, max_edits)).alias("index"), F.array(*probe_keys(line, length, max_edits)).alias("probe"))


def _side(keys: DataFrame, kind: str, name: str) -> DataFrame:
    """One row for each key of ``kind``, the line's columns as a struct ``name``."""
    line = F.struct(*(c for c in keys.columns if c not in ("index", "probe")))
    return keys.select(line.alias(name), F.explode(kind).alias("key"))


def _alike(max_edits: int) -> Column:
    """Whether ``x`` and ``y`` are different lines whose parities allow for ``max_edits`` edits."""
    flips = lambda parity: F.bit_count(F.col(f"x.{parity}").bitwiseXOR(F.col(f"y.{parity}")))
    return (F.col("x.hash") != F.col("y.hash")) & (flips("letters") <= 2 * max_edits) & (flips("words") <= 3 * max_edits)


def pairs_with_first(keys: DataFrame, max_edits: int) -> DataFrame:
    """``a, b``: each line, and the earliest line under each of its segments where the two may be near."""
    found = []
    for kind, other in (("index", "probe"), ("probe", "index")):
        first = _side(keys, kind, "y").groupBy("key").agg(F.min_by("y", F.struct("y.place", "y.hash")).alias("y"))
        found.append(_side(keys, other, "x").join(first, "key").where(_alike(max_edits) & (F.col("y.place") < F.col("x.place"))))
    return found[0].union(found[1]).select(F.col("x.hash").alias("a"), F.col("y.hash").alias("b")).distinct()


def candidate_pairs(keys: DataFrame, max_edits: int) -> DataFrame:
    """``a, b``: different lines that share a segment and may be near, if the earlier one comes before the ``match`` of the other."""
    later_match = F.when(F.col("x.place") > F.col("y.place"), F.col("x.match")).otherwise(F.col("y.match"))
    x, y = _side(keys, "probe", "x"), _side(keys, "index", "y")
    pairs = x.join(y, (x["key"] == y["key"]) & _alike(max_edits) & (F.least("x.place", "y.place") < later_match))
    return pairs.select(F.least("x.hash", "y.hash").alias("a"), F.greatest("x.hash", "y.hash").alias("b")).distinct()


def near_places(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """``line_hash, near_place``: for the later line of each pair within ``max_edits`` edits, the earliest place of the other."""
    left, right = (lines.select(F.col("line_hash").alias(x), F.col("line").alias(f"line_{x}"), F.col("place").alias(f"place_{x}"))
                   for x in "ab")
    close = pairs.join(left, "a").join(right, "b").where(F.levenshtein("line_a", "line_b", max_edits) >= 0)
    return close.select(
        F.when(F.col("place_a") > F.col("place_b"), F.col("a")).otherwise(F.col("b")).alias("line_hash"),
        F.least("place_a", "place_b").alias("near_place"),
    ).groupBy("line_hash").agg(F.min("near_place").alias("near_place"))


def first_places(documents: DataFrame) -> DataFrame:
    """``line_hash, first_place, n``: where each different line stands first, and how often it occurs."""
    return text_lines(documents).groupBy(F.xxhash64("line").alias("line_hash")).agg(
        F.min("place").alias("first_place"), F.count("*").alias("n"))


def near_lines(
    documents: DataFrame, firsts: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """``line_hash, near_place``: the first place of the earliest line within ``max_edits`` edits that comes before.

    ``firsts`` are the ``first_places`` of the documents.
    """
    partners = lines_with_partner(documents, max_edits, min_length)
    spot = F.xxhash64("line_hash", "place").alias("spot")
    wanted = cut_lineage(
        firsts.withColumnRenamed("first_place", "place").join(partners, "line_hash").select("line_hash", "place", spot), "line-hashes")
    # Few lines have a partner: only their texts are fetched, by another pass over the documents.  Joining on
    # line and place spreads the copies of a very frequent line over all tasks.
    lines = cut_lineage(
        text_lines(documents).where(F.length("line") >= min_length)
        .withColumn("line_hash", F.xxhash64("line")).select(spot, "line")
        .join(wanted.hint("merge"), "spot").drop("spot").distinct(), "line-texts")
    keys = cut_lineage(line_keys(lines, max_edits), "line-keys")
    matched = cut_lineage(near_places(pairs_with_first(keys, max_edits), lines, max_edits), "line-matches")
    known = keys.join(matched.withColumnRenamed("line_hash", "hash"), "hash", "left").withColumn(
        "match", F.coalesce("near_place", "place")).drop("near_place")
    earlier = near_places(cut_lineage(candidate_pairs(known, max_edits), "line-pairs"), lines, max_edits)
    return earlier.union(matched).groupBy("line_hash").agg(F.min("near_place").alias("near_place"))


def repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``doc_id, text_hash, line_no, first_doc_id`` of every line that repeats an earlier one."""
    lines = text_lines(documents).select("doc_id", "text_hash", "line_no", "place", F.xxhash64("line").alias("line_hash"))
    firsts = cut_lineage(first_places(documents), "line-places")
    near = cut_lineage(near_lines(documents, firsts, max_edits), "near-lines")
    origins = cut_lineage(
        firsts.join(near, "line_hash", "left").where("n > 1 or near_place is not null"), "line-origins")
    return lines.join(origins, "line_hash").where("place > first_place or near_place < first_place").select(
        "doc_id", "text_hash", "line_no", document_at(F.least("first_place", "near_place")).alias("first_doc_id"))


def _by_document(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """``documents`` (with ``text_hash``) and the array ``repeats`` of (line_no, first_doc_id), in line order."""
    grouped = repeats.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "first_doc_id"))).alias("repeats"))
    return documents.join(
        grouped, documents["doc_id"].eqNullSafe(grouped["_id"]) & (documents["text_hash"] == grouped["_hash"]), "left"
    ).drop("_id", "_hash")


def line_report(documents: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Per document: ``doc_id, n_lines, n_repeats`` and ``repeats``, each repeated line with the document it first stands in."""
    sized = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(
        F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    none = F.array().cast("array<struct<line_no:int,first_doc_id:bigint>>")
    return _by_document(sized, repeated_lines(documents, max_edits)).select(
        "doc_id", "n_lines", F.coalesce(F.size("repeats"), F.lit(0)).alias("n_repeats"),
        F.coalesce("repeats", none).alias("repeats"))


def remove_repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``documents`` with every repeated line taken out of ``text``; a text of repeats alone becomes empty."""
    # The other columns travel as one, so that no name of theirs can clash.
    others = F.struct(*(F.col(name) for name in documents.columns if name != "text")).alias("others")
    plain = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), others)
    joined = _by_document(plain, repeated_lines(documents.select("doc_id", "text"), max_edits))
    kept = F.array_join(F.filter(
        F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col("repeats.line_no"), i)), "\n")
    return joined.withColumn("text", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(kept)).select(
        "others.*", "text").select(*documents.columns)
