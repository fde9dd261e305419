"""Find benchmark passages in training documents with a positional inverted index.

The index stores, for every document, where the benchmark's terms occur. A
passage is looked up from its rarest terms: each posting, moved back by the
term's place in the item, says where the item would begin in the document. Only
places on which the lists of the two rarest terms of a run agree are compared
word by word, so common words never multiply the work.

Everything is built from Spark's own functions. Words are runs of digits,
letters and characters beyond ASCII, with A to Z folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from logscope.workspace import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    # lower() is much faster than translate(), but would also fold letters beyond ASCII
    folded = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per word of the benchmark: ``item`` (a key of id and text), ``item_id``, ``length``, ``place``, ``term``."""
    words = items.select(F.xxhash64(id_col, text_col).alias("item"), F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("words")).dropDuplicates(["item"])
    return words.select("item", "item_id", F.size("words").alias("length"), F.posexplode("words").alias("place", "word")).withColumn("term", F.xxhash64("word"))


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings ``(row_key, term, at)`` of the given ``term`` hashes; ``row_key`` is ``xxhash64(id, text)``."""
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("row_key"), words_of(F.col(text_col)).alias("words"))
    words = keyed.select("row_key", F.posexplode("words").alias("at", "word"))
    return words.select("row_key", "at", F.xxhash64("word").alias("term")).join(terms.select("term").distinct(), "term")


def rarest_terms(places: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """The two rarest terms of every run of ``window`` words of an item (of the whole item if shorter)."""
    common = index.groupBy("term").agg(F.count("*").alias("postings"))
    run = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    ranked = places.join(common, "term", "left").withColumn("run", F.sort_array(F.collect_list(F.struct(F.coalesce("postings", F.lit(0)).alias("n"), "place", "term")).over(run)))
    whole = ranked.where(F.col("place") <= F.greatest(F.lit(0), F.col("length") - window))
    return whole.select("item", "length", F.explode(F.slice("run", 1, 2)).alias("r")).select("item", "length", "r.place", "r.term").distinct()


def alignments(index: DataFrame, rare: DataFrame) -> DataFrame:
    """Where an item may lie: ``(row_key, item, shift)``, with the item's first word at document word ``shift``."""
    moved = index.join(rare, "term").select("row_key", "item", "length", (F.col("at") - F.col("place")).alias("shift"))
    agreed = moved.groupBy("row_key", "item", "length", "shift").agg(F.count("*").alias("lists"))
    return agreed.where(F.col("lists") >= F.least(F.lit(2), F.col("length"))).select("row_key", "item", "shift")


def proximity_matches(index: DataFrame, rare: DataFrame, slack: int = 10, share: float = 0.75) -> DataFrame:
    """Items whose rare terms lie close to their places in a document, whatever stands between them.

    Returns ``(row_key, item, found long)`` where at least ``share`` of the
    item's rare terms occur with shifts that differ by less than ``2 * slack``.
    """
    total = rare.groupBy("item").agg(F.count("*").alias("rare"))
    moved = index.join(rare, "term").select("row_key", "item", "place", F.floor((F.col("at") - F.col("place")) / slack).alias("zone"))
    zones = moved.select("row_key", "item", "place", F.explode(F.array("zone", F.col("zone") + 1)).alias("zone")).distinct()
    found = zones.groupBy("row_key", "item", "zone").agg(F.count("*").alias("found"))
    return found.join(total, "item").where(F.col("found") >= share * F.col("rare")).groupBy("row_key", "item").agg(F.max("found").alias("found"))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Documents with the words that also stand in ``window`` consecutive words of a benchmark item.

    An item with fewer words counts as one run; one without words never occurs.
    Returns all input columns, then ``n_words long``, ``n_hit long`` (words inside
    an occurrence), ``item_ids array<string>`` (distinct, sorted as text) and
    ``near_ids array<string>`` (items of which at least three quarters of the rare
    terms stand near their places, whatever was changed or put in between);
    input columns of these names are replaced. Null and empty texts have no
    words. Repeated rows get equal answers, repeated items count once by id, and
    an item without id marks words but is not listed.
    """
    scratch = Scratch(docs.sparkSession, "phrase-index")
    places = scratch.save("places", item_terms(items, item_col, "text"))
    index = scratch.save("index", build_index(docs, places, id_col, text_col))
    wording = places.groupBy("item").agg(F.first("item_id").cast("string").alias("item_id"), F.expr("transform(array_sort(collect_list(struct(place, word))), x -> x.word)").alias("wording"))
    rare = scratch.save("rare", rarest_terms(places, index, window))
    # each item's words come once per document, however many places they may stand at
    shifts = alignments(index, rare).groupBy("row_key", "item").agg(F.collect_list("shift").alias("shifts"))
    near = proximity_matches(index, rare).join(wording, "item").groupBy("row_key").agg(F.sort_array(F.collect_set("item_id")).alias("near"))
    found = shifts.join(wording, "item").groupBy("row_key").agg(F.collect_list(F.struct("item_id", "shifts", "wording")).alias("candidates"))
    by_doc = scratch.save("found", found.join(near, "row_key", "full"))
    scratch.drop("index", "places", "rare")

    others = [c for c in docs.columns if c not in ("n_words", "n_hit", "item_ids", "near_ids")]
    rows = docs.select(F.xxhash64(id_col, text_col).alias("row_key"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    # the candidates grow with the corpus, so they are never broadcast
    joined = rows.join(by_doc.hint("merge"), "row_key", "left")
    text = F.col(f"c{others.index(text_col)}")
    # a generator keeps the split from being repeated for every word compared below
    split = joined.select("*", F.explode(F.array(words_of(text))).alias("words")).drop("row_key")
    # stretches of equal words from ``shift`` on, as long as a window at least
    stretch, stretches = "struct<first:int,next:int>", "struct<equal:int,found:array<struct<first:int,next:int>>>"
    equal = f"""aggregate(sequence(0, size(c.wording)), cast(named_struct('equal', 0, 'found', array()) as {stretches}), (a, i) -> cast(
        if(coalesce(shift + i >= 0 and get(words, shift + i) = get(c.wording, i), false), named_struct('equal', a.equal + 1, 'found', a.found),
           named_struct('equal', 0, 'found', if(a.equal >= least({int(window)}, size(c.wording)), concat(a.found, array(named_struct('first', shift + i - a.equal, 'next', shift + i))), a.found)))
        as {stretches})).found"""
    hits = F.expr(f"transform(candidates, c -> struct(c.item_id as item_id, flatten(transform(c.shifts, shift -> {equal})) as at))")
    marked = split.select("*", F.explode(F.array(F.when(F.col("candidates").isNotNull(), F.filter(hits, lambda h: F.size(h["at"]) > 0)))).alias("hits"))
    # words in any stretch: in order, each stretch adds what lies beyond those before it
    n_hit = F.expr(f"""aggregate(array_sort(cast(flatten(hits.at) as array<{stretch}>)), named_struct('n', 0, 'upto', 0), (a, s) ->
        named_struct('n', a.n + greatest(0, s.next - greatest(s.first, a.upto)), 'upto', greatest(a.upto, s.next))).n""")
    none = F.array().cast("array<string>")
    return marked.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(others)],
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(n_hit, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.sort_array(F.array_distinct(F.array_compact(F.col("hits.item_id")))), none).alias("item_ids"),
        F.coalesce("near", none).alias("near_ids"),
    )


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words were found in the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
