"""Document fingerprints as Merkle trees over paragraphs and sections.

A text is cut into paragraphs at line ends and, so that a long line is no single
leaf, after every punctuation mark.  What is still long is cut after words that
their hash chooses, or after such characters where no white space parts words, so an
edit moves no cut but those beside it.  A paragraph whose hash falls into
one eighth of all values ends a section; an edit therefore moves no section
border but its own.  Sections are hashed from their paragraphs, the root from
its sections, so equal roots mean equal texts.  A fingerprint is the root and
the leaves by section, ``root:leaves/leaves/...``: two fingerprints alone show
which sections and paragraphs differ.

Everything is a Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from edgeframe.tables import read_table

#: After a line end, after white space that follows a punctuation mark or another sign, or after a full-width mark.
BORDER = r"(?<=\n)|(?<=[^\p{L}\p{M}\p{N}\s][ \t])|(?<=[\u3001\u3002\uff01\uff0c\uff0e\uff1a\uff1b\uff1f\uff61])"
#: Longer pieces, in characters, are cut further.
LONG = 100
#: After white space, and after every character that 23 others precede without any.
WORD_BORDER = r"(?<=\s)|(?<=\S{24})"
#: Of the words in a long piece, one in so many ends a paragraph.
WORDS = 8
CUT = "\0"


def _pieces(text: Column) -> Column:
    """A text's paragraphs.  In long ones a CUT stands after each chosen word, and two for each that was there."""

    def cut(piece: Column) -> Column:
        words = F.split(F.replace(piece, F.lit(CUT), F.lit(CUT * 2)), WORD_BORDER)
        marked = F.transform(words, lambda w: F.when(F.pmod(F.xxhash64(w), F.lit(WORDS)) == 0, F.concat(w, F.lit(CUT))).otherwise(w))
        return F.split(F.array_join(marked, ""), r"(?<=\x00)")

    return F.flatten(F.transform(F.split(text, BORDER), lambda p: F.when(F.length(p) > LONG, cut(p)).otherwise(F.array(p))))


def paragraph_hashes(text: Column) -> Column:
    """64-bit hashes of a text's paragraphs as 16 hex digits; those that end a section have a slash after them."""
    digits = F.transform(_pieces(text), lambda p: F.lower(F.lpad(F.hex(F.xxhash64(p)), 16, "0")))
    return F.transform(digits, lambda d: F.when(F.right(d, F.lit(1)).isin("0", "8"), F.concat(d, F.lit("/"))).otherwise(d))


def fingerprint(paragraphs: Column) -> Column:
    """The root, and of each paragraph's hash the last 8 digits."""
    sections = F.split(F.array_join(paragraphs, ""), "/")
    root = F.md5(F.array_join(F.transform(sections, lambda s: F.md5(s.cast("binary"))), "").cast("binary"))
    leaves = F.array_join(F.transform(paragraphs, lambda p: F.substring(p, 9, 9)), "")
    return F.concat_ws(":", root, leaves)


def likeness(one: Column, other: Column) -> Column:
    """Shared paragraphs as a share of all different paragraphs of both texts, each text counting half."""
    shared = F.size(F.array_intersect(one, other))
    return 2 * shared / (F.size(F.array_distinct(one)) + F.size(F.array_distinct(other)))


def with_next_text(documents: DataFrame) -> DataFrame:
    """(doc_id, text, paragraphs, next_text, next_paragraphs), the next document being that of the next lower id.

    After the lowest id comes the highest; a null id counts as lowest, and a null
    text as empty.  Ids are cut into about as many ranges as a range has rows.
    Each range also gets the first document of the range after it, so every text
    crosses the network once and no task sees more than one range at a time.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    width = max(1, ((high or 0) - (low or 0)) // max(1, int(n**0.5)))
    ranged = F.coalesce(F.expr(f"doc_id div {width}"), F.lit((low or 0) // width - 2))
    firsts = rows.groupBy(ranged.alias("range")).agg(F.max("doc_id").alias("first"))
    upward = Window.orderBy("range")  # one row for each range
    lowest = F.min("range").over(Window.partitionBy())
    guests = firsts.select("first", F.coalesce(F.lead("range").over(upward), lowest).alias("guest_of"))
    # Broadcast: a row for each range, of which there are about as many as the square root of the documents.
    placed = rows.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("first")), "left").select(
        "doc_id",
        "text",
        F.explode(
            F.filter(
                F.array(
                    F.struct(ranged.alias("range"), F.lit(False).alias("guest")),
                    F.struct(F.col("guest_of").alias("range"), F.lit(True).alias("guest")),
                ),
                lambda place: place["range"].isNotNull(),
            )
        ).alias("place"),
    )
    dealt = placed.select("doc_id", "text", "place.*").repartition("range")
    hashed = dealt.withColumn("paragraphs", paragraph_hashes(F.col("text")))
    downward = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    following = F.lead(F.struct("text", "paragraphs")).over(downward)
    return (
        hashed.withColumn("following", following)
        .where(~F.col("guest"))
        .select("doc_id", "text", "paragraphs", F.col("following.text").alias("next_text"), F.col("following.paragraphs").alias("next_paragraphs"))
    )


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited texts, and how alike they are.

    The edit replaces the last third of a text by the beginning of the next
    document's.  Returns one row per row of ``documents``: (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).
    Reads ``doc_id`` and ``text`` only; an empty table gives an empty table.
    """
    third = F.floor(F.length("text") / 3).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.length("text") - third)
    edited = with_next_text(documents).withColumn("edited", F.concat(kept, F.substring(F.col("next_text"), F.lit(1), third)))
    hashed = edited.withColumn("edited_paragraphs", paragraph_hashes(F.col("edited")))
    return hashed.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("paragraphs")).alias("fingerprint"),
        fingerprint(F.col("edited_paragraphs")).alias("edited_fingerprint"),
        likeness(F.col("paragraphs"), F.col("edited_paragraphs")).alias("near_edited"),
        likeness(F.col("paragraphs"), F.col("next_paragraphs")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text and with the next document."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
