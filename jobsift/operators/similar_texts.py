"""Groups of texts that share most of their word sequences.

An exact join on the Jaccard similarity of the texts' sets of word
sequences, with DataFrame operations only:

1. Texts with the same words are one document, however many there are.
2. Sequences found in one document only can't be shared.  Documents that have
   too many of them link with nothing and are done.
3. Two similar sets must have one of their rarest shared sequences in common
   (the prefix filter), so only documents that meet there are compared.
4. Each such meeting first compares all its documents with one of them.  Later
   comparisons leave out documents that are connected by then, so a large
   group of near copies costs about as many comparisons as it has members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import col_of
from jobsift.operators.components import connected
from jobsift.session import work_path

WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: str | Column) -> Column:
    """Maximal runs of Unicode letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(WORD_PATTERN), F.lit(0))


def word_sequences(found: Column, length: int) -> Column:
    """64-bit hashes of the distinct sequences of ``length`` words in an array
    of at least so many."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(found) - length, F.lit(0)))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + n) for n in range(length)])))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, "similar-texts", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _comparable(size: Column, other: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return F.least(size, other) * 100 >= F.greatest(size, other) * percent


def _meetings(documents: DataFrame, percent: int) -> DataFrame:
    """``sequence, doc, size``: where similar documents are bound to meet."""
    each = documents.select("doc", "size", F.explode("sequences").alias("sequence"))
    shared = each.groupBy("sequence").agg(F.count(F.lit(1)).alias("_documents")).where("_documents > 1")
    needed = F.ceil(F.col("size") * percent / F.lit(100)).cast("int")
    rarest_first = F.array_sort(F.collect_list(F.struct("_documents", "sequence")))
    kept = (
        each.join(shared, "sequence").groupBy("doc", "size").agg(rarest_first.alias("_shared"))
        .withColumn("_spare", F.size("_shared") - needed).where("_spare >= 0")
    )
    return kept.select("doc", "size", F.explode(F.slice("_shared", F.lit(1), F.col("_spare") + 1)).alias("_s")).select(
        "_s.sequence", "doc", "size"
    )


def _similar(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``one``, ``two``) whose sets are similar enough."""
    sides = [documents.select(F.col("doc").alias(c), F.col("sequences").alias(f"_{c}")) for c in ("one", "two")]
    common = F.size(F.array_intersect("_one", "_two"))
    compared = pairs.join(sides[0], "one").join(sides[1], "two").select(
        "one", "two", common.alias("_common"), (F.size("_one") + F.size("_two")).alias("_sizes")
    )
    return compared.where(F.col("_common") * 100 >= (F.col("_sizes") - F.col("_common")) * percent).select("one", "two")


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two")).distinct()


def _near_copies(documents: DataFrame, percent: int) -> DataFrame:
    """``node, root`` for documents that links connect with a smaller one."""
    met = _stored(_meetings(documents, percent), "meetings")
    first = met.groupBy("sequence").agg(F.min(F.struct("doc", "size")).alias("_first"))
    to_first = met.join(first, "sequence").where(
        (F.col("doc") != F.col("_first.doc")) & _comparable(F.col("size"), F.col("_first.size"), percent)
    )
    tried = _stored(_ordered_pairs(to_first.select(F.col("doc").alias("one"), F.col("_first.doc").alias("two"))), "tried")
    links = _stored(_similar(tried, documents, percent), "links")

    groups = connected(links)
    placed = met.join(groups, met["doc"] == groups["node"], "left").select(
        "sequence", "doc", "size", F.coalesce("root", "doc").alias("root")
    )
    placed = _stored(placed, "placed")
    main = placed.groupBy("sequence").agg(F.min(F.struct("doc", "root")).alias("_first"))
    apart = placed.join(main, "sequence").where(F.col("root") != F.col("_first.root")).select(
        "sequence", F.col("doc").alias("one"), F.col("size").alias("_size"), F.col("root").alias("_root")
    )
    rest = apart.join(placed, "sequence").where(
        (F.col("root") != F.col("_root")) & _comparable(F.col("size"), F.col("_size"), percent)
    )
    rest = _ordered_pairs(rest.select("one", F.col("doc").alias("two"))).join(tried, ["one", "two"], "left_anti")
    return connected(links.unionByName(_similar(rest, documents, percent)))


def group_similar(texts: DataFrame, text: str, percent: int = 80, length: int = 5) -> DataFrame:
    """``texts`` with ``text_group``, equal for rows whose texts are connected
    by links.  Two texts are linked if the sets of ``length``-word sequences in
    them share at least ``percent`` of all their distinct sequences.

    Case, punctuation and white space don't matter.  Rows whose text is null or
    has fewer than ``length`` words are left out.  Repeated rows stay, in one
    group.  Group numbers mean nothing beyond one call.  Sequences are compared
    by 64-bit hashes.
    """
    found = texts.withColumn("_words", words(text)).where(F.size("_words") >= length)
    keyed = _stored(found.withColumn("_copy", F.md5(F.array_join("_words", " ").cast("binary"))).drop("_words"), "texts")
    one_each = keyed.groupBy("_copy").agg(F.first(text).alias("_text"))
    # The text's words are bound to a lambda variable, so they are found once.
    sequences = F.element_at(F.transform(F.array(words("_text")), lambda w: word_sequences(w, length)), 1)
    documents = one_each.select("_copy", F.monotonically_increasing_id().alias("doc"), sequences.alias("sequences"))
    # Numbers are given while writing: later steps all read the same ones.
    documents = _stored(documents, "documents").withColumn("size", F.size("sequences"))
    groups = _near_copies(documents, percent)
    group = documents.join(groups, documents["doc"] == groups["node"], "left").select(
        "_copy", F.coalesce("root", "doc").alias("text_group")
    )
    return keyed.join(group, "_copy").select(*texts.columns, "text_group")
