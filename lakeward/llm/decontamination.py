"""Finds benchmark passages in training documents with a positional inverted index.

First all documents are counted for every word of the benchmark.  The index then
holds the documents and places of each phrase's rarest words only.  A phrase is
looked up from its rarest word: each of that word's postings names the place where
the phrase would have to start, and the next rarest word's, moved back by its place
in the phrase, must name the same.  The other words' postings are made for the few
documents that are left, and must agree too.

Copies with words changed, dropped, inserted or moved are found by proximity:
nearly all words of a phrase, in any order, close together.  As few of them may
be missing, two of the phrase's rarest words must stand close together; the words
around such postings are compared with the phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.storage import kept

#: Words in a phrase that is looked up; shorter benchmark texts are looked up whole.
WINDOW_WORDS = 10
#: For proximity, one word may be missing for so many in a phrase, and one other may stand between for so many.
WORDS_PER_MISSING, WORDS_PER_OTHER = 10, 5

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case.

    The array can start and end with an empty string, which is no word.
    """
    return F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS)


def word_count(words: Column) -> Column:
    return (F.size(words) - (words[0] == "").cast("int") - ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")).cast("long")


def phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Every run of ``window`` words of each benchmark item, or the whole of a shorter one: item_id, phrase."""
    words = benchmark.select("item_id", F.filter(split_words(F.col("text")), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("phrase"))


def wanted_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """The distinct phrases: phrase_id, phrase and the ids of the items that have it."""
    return kept(phrases(benchmark, window).groupBy("phrase").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")).withColumn("phrase_id", F.monotonically_increasing_id()), "phrases")


def numbered(docs: DataFrame) -> DataFrame:
    """A written copy of ``docs``: ``row_id`` (long, unique), the whole ``row`` as a struct, and ``n_words``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return kept(docs.select(F.monotonically_increasing_id().alias("row_id"), row, word_count(split_words(F.col("text"))).alias("n_words")), "documents")


def counted_terms(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The numbered words of the phrases, with how often ``docs`` have them: term, word, count."""
    words = kept(wanted.select(F.explode("phrase").alias("word")).distinct().select(F.monotonically_increasing_id().alias("term"), "word"), "terms")
    counts = docs.select(F.explode(split_words(F.col("row.text"))).alias("word")).join(words, "word").groupBy("term").count()
    return kept(words.join(counts, "term", "left").select("term", "word", F.coalesce("count", F.lit(0)).alias("count")), "counted-terms")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where ``docs`` have the ``terms``: row_id, place, term."""
    places = docs.select("row_id", F.posexplode(split_words(F.col("row.text"))).alias("place", "word"))
    return kept(places.join(terms.select("term", "word"), "word").select("row_id", "place", "term"), "index")


def _ids(phrases_found: DataFrame, wanted: DataFrame, *more: Column) -> DataFrame:
    """For each row_id, the sorted ids of the items whose phrases were found."""
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    return phrases_found.select("row_id", "phrase_id").distinct().join(wanted.select("phrase_id", "items"), "phrase_id").groupBy("row_id").agg(ids, *more)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """For each row of ``docs``, what it shares with ``benchmark``: ``row``, ``n_words``, ``n_hit`` and ``items``.

    ``row`` is the document's whole row as a struct; it needs a ``text``.
    ``n_hit`` counts the words inside any occurrence of a benchmark phrase, and
    ``items`` has the ids of the items with such a phrase, as sorted strings.  A
    null text has no words; a benchmark row without words finds nothing, and one
    without an id counts in ``n_hit`` only.
    """
    docs = numbered(docs)
    wanted = wanted_phrases(benchmark, window)
    terms = counted_terms(docs, wanted)

    parts = wanted.select("phrase_id", F.posexplode("phrase").alias("offset", "word")).join(terms, "word")
    ranked = parts.groupBy("phrase_id").agg(F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias("terms"))
    known = kept(ranked.where(F.col("terms")[0]["count"] > 0), "lookups")  # a word without postings rules its phrase out

    rarest = known.select(F.explode(F.slice("terms", 1, 2)["term"]).alias("term")).distinct()
    index = build_index(docs, terms.join(rarest, "term", "left_semi"))
    first, second = F.col("terms")[0], F.get("terms", F.lit(1))
    starts = index.join(known.select("phrase_id", "terms", first["term"].alias("term"), first["offset"].alias("offset")), "term")
    starts = starts.select("row_id", "phrase_id", "terms", (F.col("place") - F.col("offset")).alias("start"))
    paired = starts.where(F.size("terms") > 1).select("*", (F.col("start") + second["offset"]).alias("place"), second["term"].alias("term"))
    likely = kept(paired.join(index, ["row_id", "place", "term"]).select("row_id", "phrase_id", "start", F.size("terms").alias("length"), F.slice("terms", 3, window).alias("others")), "likely")

    whole = build_index(docs.join(likely.select("row_id").distinct(), "row_id", "left_semi"), terms)
    expected = likely.select("row_id", "phrase_id", "start", "length", F.explode("others").alias("other"))
    agreeing = expected.select("row_id", "phrase_id", "start", "length", (F.col("start") + F.col("other.offset")).alias("place"), "other.term").join(whole, ["row_id", "place", "term"])
    agreeing = agreeing.groupBy("row_id", "phrase_id", "start", "length").count().where("count = length - 2").drop("count")
    single = starts.where(F.size("terms") == 1).select("row_id", "phrase_id", "start", F.lit(1).alias("length"))
    found = agreeing.unionByName(likely.where("length = 2").drop("others")).unionByName(single)

    # words up to the furthest end so far are counted already
    earlier = Window.partitionBy("row_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.groupBy("row_id", "start").agg((F.col("start") + F.max("length")).alias("stop"))
    fresh = F.greatest(F.col("stop") - F.greatest(F.col("start"), F.coalesce(F.max("stop").over(earlier), F.lit(0))), F.lit(0))
    hits = spans.select("row_id", fresh.alias("fresh")).groupBy("row_id").agg(F.sum("fresh").alias("n_hit"))

    shared = kept(hits.join(_ids(found, wanted), "row_id"), "shared")
    return docs.join(shared, "row_id", "left").select("row", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def find_near_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """For each row of ``docs``, the benchmark phrases that it has nearly: ``row``, ``n_near`` and ``items``.

    A phrase of n words counts if n + n / 5 words in a row of the text hold all
    but n / 10 of its words (both rounded down), in any order; a word that the
    phrase repeats must be repeated there too.  So every exact occurrence counts.
    ``n_near`` is the number of such phrases, and ``items`` has the ids of their
    items, as sorted strings.
    """
    docs = numbered(docs)
    wanted = wanted_phrases(benchmark, window)
    terms = counted_terms(docs, wanted)

    # of two more words than may be missing, two are there; words that no document has are the rarest
    parts = wanted.select("phrase_id", F.explode("phrase").alias("word")).join(terms, "word")
    ranked = parts.groupBy("phrase_id").agg(F.sort_array(F.collect_list(F.struct("count", "term"))).alias("terms"))
    needed = F.floor(F.size("terms") / WORDS_PER_MISSING).cast("int") + 2
    anchors = kept(ranked.select("phrase_id", F.slice("terms", F.lit(1), needed)["term"].alias("terms")), "anchors")
    index = build_index(docs, terms.join(anchors.select(F.explode("terms").alias("term")).distinct(), "term", "left_semi"))

    reach = window + window // WORDS_PER_OTHER - 1
    chosen = anchors.where(F.size("terms") > 1).select("phrase_id", "terms", F.posexplode("terms").alias("at", "one"))
    chosen = chosen.select("phrase_id", "one", F.explode(F.slice("terms", F.col("at") + 2, F.size("terms"))).alias("other"))
    couples = chosen.select("phrase_id", F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct()
    after = Window.partitionBy("row_id").orderBy("place").rangeBetween(1, reach)
    close = index.withColumn("next", F.collect_set("term").over(after)).withColumn("next", F.explode("next"))
    close = close.select("row_id", "place", F.least("term", "next").alias("one"), F.greatest("term", "next").alias("other"))
    spots = kept(close.join(couples, ["one", "other"]).select("row_id", "place", "phrase_id").distinct(), "spots")

    def around(words: Column) -> Column:
        """Each spot's phrase with the words up to ``reach`` places away; null beyond the text."""
        steps = F.sequence(F.lit(-reach), F.lit(reach))
        return F.transform("spots", lambda spot: F.struct(spot["phrase_id"].alias("phrase_id"), F.transform(steps, lambda step: F.get(words, spot["place"] + step)).alias("words")))

    # an array of one makes the words a variable, so that a text is split once and not for each spot
    texts = docs.select("row_id", F.col("row.text").alias("text")).join(spots.groupBy("row_id").agg(F.collect_list(F.struct("place", "phrase_id")).alias("spots")), "row_id")
    contexts = texts.select("row_id", F.inline(F.flatten(F.transform(F.array(split_words(F.col("text"))), around))))

    size = F.size("phrase")
    least, span = size - F.floor(size / WORDS_PER_MISSING).cast("int"), size + F.floor(size / WORDS_PER_OTHER).cast("int")
    sought = wanted.select(
        "phrase_id",
        "phrase",
        F.transform(F.array_distinct("phrase"), lambda w: F.struct(w.alias("word"), F.size(F.filter("phrase", lambda x: x == w)).alias("times"))).alias("parts"),
        least.alias("least"),
        span.alias("span"),
    )

    def held(start: Column) -> Column:
        """How many of the phrase's words the ``span`` words from ``start`` on hold."""
        part = F.slice("words", start, F.col("span"))
        return F.aggregate("parts", F.lit(0), lambda n, p: n + F.least(p["times"], F.size(F.filter(part, lambda w: w == p["word"]))))

    # the first test is cheap and rules out nearly all pairs
    alike = contexts.join(sought, "phrase_id").where(F.size(F.array_intersect("phrase", "words")) >= F.size("parts") - size + F.col("least"))
    near = alike.where(F.exists(F.sequence(reach + 2 - F.col("span"), F.lit(reach + 1)), lambda start: held(start) >= F.col("least"))).select("row_id", "phrase_id")
    single = index.join(anchors.where(F.size("terms") == 1).select("phrase_id", F.col("terms")[0].alias("term")), "term").select("row_id", "phrase_id")
    found = kept(_ids(near.unionByName(single), wanted, F.count(F.lit(1)).alias("n_near")), "near")
    return docs.join(found, "row_id", "left").select("row", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
