"""Removing lines that come earlier in the corpus, in the same or nearly the same words.

Two lines match if their sets of words have a Jaccard similarity of 0.8 or more.  With words in
one order for all lines, the rarest first, matching lines share a word within a short prefix.
Only lines that meet there are compared, and of those only the ones whose sizes, places of the
shared word and marks of all words still allow a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import SPACE, WORD, read_table, saved, with_small

SIMILARITY = 0.8
#: Words are counted by this many bits of their hash, and the counts ranked in so many classes.
BUCKET_BITS = 18
CLASSES = 128
#: Near copies are first looked for among lines with the same so many words at one end.
END_WORDS = 5
BLANKS = " \t\n\v\f\r"


def text_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` number from 0 and trimmed ``content`` of every line that has a word."""
    lines = (documents.where("doc_id is not null")
             .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")))
    return lines.where(F.col("content").rlike(WORD)).withColumn("content", F.btrim("content", F.lit(BLANKS)))


def word_set(content: Column) -> Column:
    """The hashes of the distinct words of a trimmed line."""
    return F.array_distinct(F.transform(F.split(content, SPACE), lambda word: F.xxhash64(word)))


def _bucket(word: Column) -> Column:
    return F.shiftrightunsigned(word, 64 - BUCKET_BITS).cast("int")


def rarity_classes(documents: DataFrame) -> bytearray:
    """For each bucket of word hashes the class of its frequency, low for rare words.

    A frequent word lifts its bucket above the others.  There are as many counts however
    large the corpus, and they only serve to order words: any order gives right matches.
    """
    words = documents.select(F.explode(F.split("text", SPACE)).alias("word"))
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).agg(F.count("*").alias("n"))
    rank = F.least(F.lit(CLASSES - 1), F.round(3 * F.log2("n")).cast("int"))
    packed = (counts.groupBy(F.shiftright("bucket", 10)).agg(F.collect_list(F.col("bucket") * CLASSES + rank).alias("ranks")))
    classes = bytearray(1 << BUCKET_BITS)
    for row in packed.collect():
        for value in row.ranks:
            classes[value // CLASSES] = value % CLASSES
    return classes


def _by_rarity(words: Column, classes: bytearray) -> Column:
    """The words, rarest class first; the class takes the place of a hash's highest byte."""
    table = F.lit(classes)

    def ranked(word: Column) -> Column:
        rank = F.ascii(F.substring(table, _bucket(word) + 1, F.lit(1)).cast("string"))
        return F.shiftleft(rank.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(word, 8))

    return F.sort_array(F.transform(words, ranked))


def _marks(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the words fall on it.

    Every bit in which two sets differ stands for a word that only one of them has.
    """
    return F.aggregate(words, F.lit(0).cast("long"), lambda marks, word: marks.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(63).cast("int"))))


def _short(word: Column) -> Column:
    """A word's lower bits, enough to meet by: chance meetings are few and fail the comparison."""
    return word.bitwiseAND(0x7FFFFFFF).cast("int")


def _ends(content: Column) -> Column:
    """Hashes of a line's first and its last few words; a near copy mostly keeps one of the two."""
    return F.array(*[_short(F.xxhash64(F.substring_index(content, " ", n))) for n in (END_WORDS, -END_WORDS)])


def _least_overlap(a: Column, b: Column) -> Column:
    """How many words sets of these sizes must share to match."""
    return F.ceil((a + b) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)


def distinct_lines(lines: DataFrame, classes: bytearray) -> DataFrame:
    """One row per different line: ``key``, its ``first`` place, how many ``times`` it occurs, the
    ``size`` of its word set, their ``marks``, the ``prefix`` in which it meets lines like it, and its ``ends``."""
    words = lines.select("doc_id", "line", F.xxhash64("content").alias("key"), word_set(F.col("content")).alias("words"),
                         _ends(F.col("content")).alias("ends"))
    size = F.size("words")
    prefix = F.slice(_by_rarity(F.col("words"), classes), 1, size - F.ceil(size * SIMILARITY - 1e-9).cast("int") + 1)
    sets = words.select("key", F.struct("doc_id", "line").alias("place"), size.alias("size"),
                        _marks(F.col("words")).alias("marks"), F.transform(prefix, _short).alias("prefix"), "ends")
    return sets.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("times"), F.first("size").alias("size"),
                                   F.first("marks").alias("marks"), F.first("prefix").alias("prefix"), F.first("ends").alias("ends"))


def postings(lines: DataFrame, word: Column, at: Column, unsettled: Column) -> DataFrame:
    """What a line shows of itself at one ``word``, the one ``at`` this index of its set.

    ``rest`` counts the words from there on.  ``shape`` is twice the size of the set, and one more
    if the line is ``unsettled``: it still asks for an earlier line that it matches.
    """
    return lines.select(word.alias("word"), "first.doc_id", "first.line", (F.col("size") - at).alias("rest"),
                        (2 * F.col("size") + unsettled.cast("int")).alias("shape"), "marks")


def candidate_pairs(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Pairs of places whose lines may match, an unsettled later one first, and how far ``apart`` their marks are.

    Both sides are :func:`postings`; a match must share one of their words.  All conditions concern
    both sides, so that Spark moves postings only once if they are compared with themselves.
    """
    a, b = ({c: F.col(f"{side}.{c}") for c in later.columns} for side in ("a", "b"))
    size, other_size = F.shiftright(a["shape"], 1), F.shiftright(b["shape"], 1)
    asks = a["shape"].bitwiseAND(1)
    least = _least_overlap(size, other_size)
    apart = F.bit_count(a["marks"].bitwiseXOR(b["marks"]))
    before = (b["doc_id"] < a["doc_id"]) | ((b["doc_id"] == a["doc_id"]) & (b["line"] < a["line"]))
    possible = (before & (asks * F.least(a["rest"], b["rest"]) >= least) & (size + other_size - apart >= 2 * least)
                & (F.least(size, other_size) >= SIMILARITY * F.greatest(size, other_size) - 1e-9))
    return (later.alias("a").join(earlier.alias("b"), (a["word"] == b["word"]) & possible)
            .select(a["doc_id"], a["line"], b["doc_id"].alias("other_doc_id"), b["line"].alias("other_line"),
                    apart.alias("apart")).distinct())


def asked_lines(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line``, hashed ``words`` and :func:`_fine_marks` of all lines in the pairs."""
    others = pairs.select(F.col("other_doc_id").alias("doc_id"), F.col("other_line").alias("line"))
    asked = saved(pairs.select("doc_id", "line").union(others).groupBy(F.col("doc_id").alias("of"))
                  .agg(F.collect_set("line").alias("asked")))
    texts = with_small(documents.select("doc_id", "text"), asked, F.col("doc_id") == F.col("of"), "inner")
    # Other lines are emptied, so that only the wanted ones are cut into words and moved.
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.when(F.array_contains("asked", i), x).otherwise(""))
    texts = texts.select("doc_id", F.array_join(lines, "\n").alias("text"))
    words = text_lines(texts).select("doc_id", "line", word_set(F.col("content")).alias("words"))
    return saved(words.withColumn("marks", _fine_marks(F.col("words"))))


def _fine_marks(words: Column) -> Column:
    """Marks of the words in each of four groups, which also tell long lines apart."""
    return F.array(*[_marks(F.filter(words, lambda w: F.shiftright(w, 6).bitwiseAND(3) == group)) for group in range(4)])


def _both(pairs: DataFrame, lines: DataFrame, column: str) -> DataFrame:
    """The pairs with one column of both lines, the other line's named ``others``."""
    return (pairs.join(lines.select("doc_id", "line", column), ["doc_id", "line"])
            .join(lines.select(F.col("doc_id").alias("other_doc_id"), F.col("line").alias("other_line"),
                               F.col(column).alias("others")), ["other_doc_id", "other_line"]))


def similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` of every pair's later line, if the two are similar enough by all their words."""
    overlap = F.size(F.array_intersect("words", "others"))
    both = _both(pairs, lines, "words").where(overlap >= _least_overlap(F.size("words"), F.size("others")))
    return saved(both.select("doc_id", "line").distinct())


def matching(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` of every later line that is similar enough to one of its earlier ones.

    Each line is first compared with the one whose marks are closest, which settles nearly all
    that have a match.  So a group of near copies costs one comparison a line, not one a pair.
    Only lines without a match there are compared with the others that finer marks still allow.
    """
    pairs = saved(pairs)
    lines = asked_lines(pairs, documents)
    closest = (pairs.groupBy("doc_id", "line").agg(F.min(F.struct("apart", "other_doc_id", "other_line")).alias("other"))
               .select("doc_id", "line", "other.other_doc_id", "other.other_line"))
    found = similar(closest, lines)
    rest = pairs.join(found, ["doc_id", "line"], "left_anti").drop("apart")
    sized = lines.select("doc_id", "line", F.struct(F.size("words").alias("size"), "marks").alias("sketch"))
    a, b = F.col("sketch"), F.col("others")
    apart = sum(F.bit_count(a["marks"][i].bitwiseXOR(b["marks"][i])) for i in range(4))
    allowed = a["size"] + b["size"] - apart >= 2 * _least_overlap(a["size"], b["size"])
    rest = saved(_both(rest, sized, "sketch").where(allowed).select(rest.columns))
    places = rest.select(F.struct("doc_id", "line").alias("place")).union(rest.select(F.struct("other_doc_id", "other_line")))
    wanted = with_small(lines, places.distinct(), F.struct("doc_id", "line") == F.col("place"), "left_semi")
    return found.union(similar(rest, wanted))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` of every line that matches one before it.

    Before means in a document with a smaller id, or further up in the same one.  An earlier
    line counts whether or not it is removed itself.  Near copies mostly begin or end alike, so
    lines are first compared with the earliest ones that do.  That settles most of a large group
    without listing its pairs; only the lines left over look for a match among all that they meet.
    """
    lines = text_lines(documents)
    sets = saved(distinct_lines(lines, rarity_classes(documents)))
    ends = postings(sets.select("first", "size", "marks", F.explode("ends").alias("end")), F.col("end"), F.lit(0), F.lit(True))
    earliest = ends.groupBy("word").agg(F.min(F.struct(*ends.columns[1:])).alias("line"))
    variants = matching(candidate_pairs(ends, earliest.select("word", "line.*")), documents)
    settled = variants.toDF("of", "at").withColumn("settled", F.lit(True))
    marked = with_small(sets.select("first", "size", "marks", "prefix"), settled,
                        (F.col("first.doc_id") == F.col("of")) & (F.col("first.line") == F.col("at")))
    words = marked.select("first", "size", "marks", F.col("settled").isNull().alias("open"), F.posexplode("prefix").alias("at", "word"))
    index = postings(words, F.col("word"), F.col("at"), F.col("open"))
    others = matching(candidate_pairs(index, index), documents)
    near = variants.union(others).select(F.struct("doc_id", "line").alias("first"), F.lit(True).alias("near"))
    again = saved(sets.select("key", "first", "times").join(near, "first", "left").where("near or times > 1")
                  .select(F.col("key").alias("of"), "first", "near"))
    keyed = lines.select("doc_id", "line", F.xxhash64("content").alias("key"))
    return (with_small(keyed, again, F.col("key") == F.col("of"), "inner")
            .where(F.coalesce("near", F.lit(False)) | (F.struct("doc_id", "line") != F.col("first"))).select("doc_id", "line"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Take the lines of :func:`repeated_lines` out of every text; other columns unchanged.

    Blank lines stay, a null text stays null, and a document all of whose lines are repeats
    keeps an empty text.  Rows that share an id are taken as one document: a line
    number found in one of them goes from all.  Rows without an id are left as they are, and their
    lines count for no others.
    """
    gone = saved(repeated_lines(documents).groupBy(F.col("doc_id").alias("of"))
                 .agg(F.collect_set("line").alias("gone")))
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"))
    kept = F.array_join(F.filter(F.split("document.text", "\n"), lambda x, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(kept)
    return (with_small(rows, gone, F.col("id") == F.col("of"))
            .select(F.col("document").withField("text", text).alias("document")).select("document.*"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated lines from all documents."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text")
