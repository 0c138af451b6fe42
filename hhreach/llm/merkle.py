"""Document fingerprints as Merkle trees over sections and paragraphs.

The leaves are short stretches of a paragraph, the nodes above them paragraphs and
sections of several paragraphs, and the root digests all sections.  Equal roots mean equal
texts.  A fingerprint lists the root, the sections and, for every paragraph, short digests of
its leaves, so two fingerprints alone tell how much two texts share.  Edits are located from
the root down: only paragraphs of sections whose digests differ are compared.  Everything is
a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hhreach.sources.sinks import cut_lineage

#: Characters of a leaf; a change costs at most the leaves it touches up to the paragraph's end.
LEAF_CHARS = 32
#: The start of a text is covered by shorter leaves as well, so short texts have several too.
OPENING_CHARS, OPENING_LEAF_CHARS = 64, 8
#: Paragraphs of a section.
SECTION_PARAGRAPHS = 16
#: Hex digits of the digests of a leaf and of a section in a fingerprint.
LEAF_DIGITS, SECTION_DIGITS = 6, 16


def _section_digests(text: Column) -> Column:
    """One digest for each section, which covers its paragraphs' digests."""
    paragraphs = F.transform(F.split(text, "\n"), lambda p: F.sha2(p, 256))
    starts = F.sequence(F.lit(1), F.size(paragraphs), F.lit(SECTION_PARAGRAPHS))
    return F.transform(starts, lambda at: F.sha2(F.array_join(F.slice(paragraphs, at, SECTION_PARAGRAPHS), ""), 256))


def _upper_nodes(sections: Column) -> Column:
    """``root:sections``: the digest of all section digests, and the start of each of them."""
    return F.concat(F.sha2(F.array_join(sections, ""), 256), F.lit(":"),
                    F.array_join(F.transform(sections, lambda digest: F.left(digest, F.lit(SECTION_DIGITS))), ""))


def fingerprint(text: Column) -> Column:
    """``root:sections:opening:paragraph:paragraph...`` with the digests of each part run together."""
    def leaves(part: Column, size: int) -> Column:
        return F.array_join(F.transform(F.regexp_extract_all(part, F.lit(f"(?s).{{1,{size}}}"), 0), lambda leaf: F.right(
            F.lpad(F.hex(F.xxhash64(leaf)), 16, "0"), F.lit(LEAF_DIGITS))), "")

    paragraphs = F.transform(F.split(text, "\n"), lambda paragraph: leaves(paragraph, LEAF_CHARS))
    # An array of one element holds the section digests, so that both nodes above use them once computed.
    upper = F.get(F.transform(F.array(_section_digests(text)), _upper_nodes), F.lit(0))
    return F.concat_ws(":", upper, leaves(F.left(text, F.lit(OPENING_CHARS)), OPENING_LEAF_CHARS), F.array_join(paragraphs, ":"))


def _leaves(print_: Column) -> Column:
    return F.regexp_extract_all(F.get(F.split(print_, ":", 3), F.lit(2)), F.lit(f"[0-9A-F]{{{LEAF_DIGITS}}}"), 0)


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct leaves that two fingerprints have in common; 1 for equal roots."""
    a, b = F.array_distinct(_leaves(left)), F.array_distinct(_leaves(right))
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(F.left(left, F.lit(64)) == F.left(right, F.lit(64)), 1.0).when(total == 0, 0.0).otherwise(shared / total)


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Numbers, from 1, of the paragraphs in which two fingerprints differ; none for equal ones.

    Paragraphs are compared by place, so one put in or taken out changes all that follow.
    """
    a, b = F.split(left, ":"), F.split(right, ":")
    sections_a, sections_b = F.get(a, F.lit(1)), F.get(b, F.lit(1))
    count = (F.greatest(F.length(sections_a), F.length(sections_b)) / SECTION_DIGITS).cast("int")

    def section(digests: Column, at: Column) -> Column:
        return digests.substr(at * SECTION_DIGITS + 1, F.lit(SECTION_DIGITS))

    def differing(at: Column) -> Column:
        first = at * SECTION_PARAGRAPHS + 1
        return F.filter(F.sequence(first, first + SECTION_PARAGRAPHS - 1), lambda k: ~F.get(a, k + 2).eqNullSafe(F.get(b, k + 2)))

    branches = F.filter(F.sequence(F.lit(0), count - 1), lambda at: section(sections_a, at) != section(sections_b, at))
    return F.when(F.get(a, F.lit(0)) == F.get(b, F.lit(0)), F.array().cast("array<int>")).otherwise(F.flatten(F.transform(branches, differing)))


def following_ids(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``next_id`` and ``quarter`` (characters to take over) for each distinct id.

    Ids are sorted in ranges; only the first id of each range crosses to the range before.
    """
    ids = (documents.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.length(F.coalesce("text", F.lit("")))).alias("n_chars")))
    ranged = cut_lineage(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()))
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first"))
    # One row for each range, so these windows hold as many rows as there are partitions.
    heads = firsts.select("range", F.coalesce(F.lead("first").over(Window.orderBy("range")),
                                              F.min("first").over(Window.partitionBy())).alias("beyond"))
    return (ranged.withColumn("within", F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id")))
                  .join(F.broadcast(heads), "range")
                  .select("doc_id", F.coalesce("within", "beyond").alias("next_id"),
                          F.floor(F.col("n_chars") / 4).cast("int").alias("quarter")))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each text of ``documents`` (doc_id, text) and an edited copy of it.

    The edit replaces the last quarter of the text by as many characters from the start of
    the next document by doc_id (the last one takes the first).  Returns ``doc_id``,
    ``n_chars``, ``edited_text``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the edited text's and the next document's fingerprint), and
    ``edited_paragraphs``, the numbers of those that the edit changed.

    Null counts as an empty text.  Of rows that repeat an id, the next document is the one
    with the smallest text.  Rows without an id have no next document: nothing replaces
    their last quarter, and ``near_next`` is 0.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # One exchange of the texts serves both sides: each document, and what its predecessor takes from it.
    # It holds no null ids, as the inner join would then read the texts a second time without them.
    placed = texts.where("doc_id is not null").repartition("doc_id")
    following = cut_lineage(following_ids(documents))
    openings = (placed.join(following.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("id"), "quarter"), "doc_id")
                      .select("id", F.expr("left(text, quarter)").alias("opening"), fingerprint(F.col("text")).alias("next_fingerprint"))
                      .groupBy("id").agg(F.min(F.struct("opening", "next_fingerprint")).alias("next")))
    followed = placed.join(openings, placed["doc_id"] == openings["id"], "left").select("doc_id", "text", "next")
    alone = texts.where("doc_id is null").withColumn("next", F.lit(None).cast(followed.schema["next"].dataType))
    edited = F.concat(F.expr("left(text, cast(length(text) - floor(length(text) / 4) as int))"),
                      F.coalesce(F.expr("left(next.opening, cast(floor(length(text) / 4) as int))"), F.lit("")))
    return (followed.unionByName(alone)
                 .withColumn("fingerprint", fingerprint(F.col("text")))
                 .withColumn("edited_text", edited)
                 .withColumn("edited_fingerprint", fingerprint(F.col("edited_text")))
                 .select("doc_id", F.length("text").cast("long").alias("n_chars"), "edited_text", "fingerprint", "edited_fingerprint",
                         likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         F.coalesce(likeness(F.col("fingerprint"), F.col("next.next_fingerprint")), F.lit(0.0)).alias("near_next"),
                         changed_paragraphs(F.col("fingerprint"), F.col("edited_fingerprint")).alias("edited_paragraphs")))
