"""Document fingerprints from closed syncmers, in built-in DataFrame functions only.

A text is split into tokens.  A run of ``RUN`` tokens is an anchor if, of the
token pairs in it, the one with the smallest hash is the first or the last.
Whether a run is an anchor depends on nothing around it, so an edit leaves
anchors elsewhere as they are.  A fingerprint keeps the anchors with the
smallest hashes together with their rough positions; two fingerprints are
alike as far as anchors recur at about the same distance from each other, so
text put in or taken out at the front doesn't hide an equal rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sightline.sources.tables import read_table

# Long words count as several tokens.
TOKEN = r"\S{1,12}"
RUN = 5
ANCHORS = 64
# Tokens in a position cell; moved anchors match in the same or a neighbouring cell.
CELL_TOKENS = 256
CELL_BITS = 12
BLOCK_ROWS = 1000
MOST_BLOCKS = 10_000


def _from(array: str | Column, start: int) -> Column:
    """The array without its first ``start`` items."""
    return F.slice(array, start + 1, F.greatest(F.size(array), F.lit(1)))


def with_fingerprint(df: DataFrame, text: str, to: str) -> DataFrame:
    """``df`` with the array<bigint> column ``to``: the fingerprint of the string column ``text``.

    A text shorter than a run has one anchor, the whole text; a null text or
    one without tokens has none.  Columns starting with ``_`` are for working.
    """
    df = df.withColumn("_tokens", F.transform(
        F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t)))
    df = df.withColumn("_pairs", F.zip_with("_tokens", _from("_tokens", 1), lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn("_least", F.zip_with("_pairs", _from("_pairs", 1), lambda a, b: F.least(a, b)))
    ends = F.zip_with("_pairs", _from("_pairs", RUN - 2), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    inner = F.zip_with("_least", _from("_least", RUN - 3), lambda a, b: F.least(a, b))

    def anchor(edge: Column, least: Column) -> Column:
        return F.when((edge["a"] == least) | (edge["b"] == least), F.xxhash64(edge["a"], least, edge["b"]))

    df = df.withColumn("_anchors", F.slice(F.zip_with(ends, inner, anchor), 1,
                                           F.greatest(F.size("_tokens") - (RUN - 1), F.lit(0))))

    def entry(value: Column, position: Column) -> Column:
        cell = F.pmod(F.floor(position / CELL_TOKENS).cast("long") + 1, F.lit(1 << CELL_BITS))
        return F.shiftleft(F.shiftright(value, CELL_BITS), CELL_BITS) + cell

    entries = F.when(F.size("_tokens") >= RUN, F.array_compact(F.transform("_anchors", entry))).when(
        F.size("_tokens") > 0, F.array(entry(F.xxhash64("_tokens"), F.lit(0)))).otherwise(F.array().cast("array<bigint>"))
    return (df.withColumn(to, F.slice(F.array_sort(F.array_distinct(entries)), 1, ANCHORS))
            .drop("_tokens", "_pairs", "_least", "_anchors"))


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' anchors, from 0 to 1, that recur in the other, all moved by about the same distance.

    The distance is the one at which most anchors recur.
    """
    def moves(x: Column) -> Column:
        same = F.filter(b, lambda y: F.shiftright(y, CELL_BITS) == F.shiftright(x, CELL_BITS))
        return F.transform(same, lambda y: x - y)

    def common(move: Column) -> Column:
        around = F.flatten(F.transform(F.array(move, move + 1, move - 1), lambda m: F.transform(b, lambda y: y + m)))
        return F.size(F.array_intersect(a, around))

    tried = F.array_union(F.array(F.lit(0).cast("long")), F.flatten(F.transform(a, moves)))
    most = F.least(F.array_max(F.transform(tried, common)), F.size(b))
    return F.when(a == b, F.lit(1.0)).otherwise(2.0 * most / (F.size(a) + F.size(b)))


def as_text(fingerprint: Column) -> Column:
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def beside_next_row(df: DataFrame, order: str, tie: Column) -> tuple[DataFrame, WindowSpec]:
    """``df`` dealt out so that each row lies beside the one that follows by ascending ``order``; the first follows the last.

    Rows go to blocks of neighbouring keys, and each block's first rows also to
    the end of the block before, with ``_guest`` set.  So no task sorts the
    table.  Block limits come from approximate percentiles and are a bounded
    list.  In the returned window, the next row is the following one.
    """
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)))
    n = df.count()
    blocks = max(1, min(MOST_BLOCKS, n // BLOCK_ROWS))
    limits = df.agg(F.percentile_approx(key, [i / blocks for i in range(1, blocks)] or [0.5], 10 * blocks)).first()[0]

    def block_in(sorted_limits: list[int]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, sorted_limits)).cast("array<bigint>"), lambda x: x <= key))

    firsts = sorted(r[1] for r in df.groupBy(block_in(sorted(set(limits or [])))).agg(F.min(key)).collect())
    own = block_in(firsts)
    before = F.when(own > 1, own - 1).otherwise(F.lit(len(firsts)))
    is_first = F.array_contains(F.array(*map(F.lit, firsts or [0])).cast("array<bigint>"), key)
    at_home = F.struct(own.alias("block"), F.lit(False).alias("guest"))
    as_guest = F.struct(before.alias("block"), F.lit(True).alias("guest"))
    placed = (df.withColumn("_place", F.explode(F.when(is_first, F.array(at_home, as_guest)).otherwise(F.array(at_home))))
              .select(*df.columns, F.col("_place.block").alias("_block"), F.col("_place.guest").alias("_guest"),
                      key.alias("_key"), tie.alias("_tie"))
              .repartition("_block"))
    return placed, Window.partitionBy("_block").orderBy("_guest", "_key", "_tie")


def fingerprint_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document (doc_id, text), of an edited version and of the next document.

    The edited text ends in the beginning of the next document by doc_id instead
    of its own last quarter.  Null texts are empty; a null id comes first; rows
    with equal ids follow each other by a hash of their texts.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts, in_order = beside_next_row(texts, "doc_id", F.xxhash64("text"))
    texts = (with_fingerprint(texts, "text", "own")  # after the shuffle, which needn't carry it
             .withColumn("next", F.lead(F.struct("text", "own")).over(in_order)).filter("not _guest"))
    changed = F.floor(F.char_length("text") / 4).cast("int")
    edited = texts.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "own", F.col("next.own").alias("next_own"),
        F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - changed),
                 F.substring(F.col("next.text"), F.lit(1), changed)).alias("edited"))
    edited = with_fingerprint(edited, "edited", "edited_own")
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited_own")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited_own")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document's fingerprint recognises it after an edit, and tells it from another one."""
    return fingerprint_edited(read_table(spark, data_dir, "documents"))
