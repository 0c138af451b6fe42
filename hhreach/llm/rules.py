"""Quality rules whose limits follow from the corpus itself.

Each document gets a few signals: length of its words, symbols and repeated lines.  Quantile sketches of the signals are built for every language and source, and
merged where a source has few documents.  Limits read from the sketches replace fixed
cutoffs: a document fails a rule if its signal lies far from what is usual where it comes
from.  Everything is a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hhreach.sources.sinks import cut_lineage

#: Documents below this many words, or with a larger share of words in repeated phrases, fail whatever their source.
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: Words of a phrase.
PHRASE_WORDS = 5
#: A source with fewer documents is judged by its language, and a language with fewer by the whole corpus.
MIN_DOCUMENTS = 200
#: Size of a sketch: ranks err by about 0.4 %.
SKETCH_SIZE = 800
#: Distance from the median to a limit, in distances between the median and the lowest tenth.
SPREADS = 4.0
#: Short texts scatter more: below this many words, limits widen with the square root of what is missing.
STEADY_WORDS = 100
#: Signals of a document: added distance that still passes, and whether low values fail too.
SIGNALS = {"word_length": (0.8, True), "symbol_share": (0.1, False), "line_share": (0.5, False)}

_WORD, _SPACE, _SYMBOL = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]", r"[#*$%&|<>]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words of an array that stand in a phrase found twice or more in it, the first time included."""
    def phrases(words: Column) -> Column:
        """Hash of the phrase that starts at each word."""
        return F.transform(F.slice(words, F.lit(1), F.size(words) - PHRASE_WORDS + 1),
                           lambda word, at: F.xxhash64(word, *(F.get(words, at + k) for k in range(1, PHRASE_WORDS))))

    def starts(places: Column) -> Column:
        """Positions of phrases that occur again, from all phrases sorted by hash and position."""
        same = lambda place, other: F.coalesce(place["phrase"] == F.get(places, other)["phrase"], F.lit(False))
        return F.sort_array(F.transform(F.filter(places, lambda p, k: same(p, k - 1) | same(p, k + 1)), lambda p: p["at"]))

    def covered(found: Column) -> Column:
        """Each phrase covers its words up to the start of the next one."""
        reach = F.transform(found, lambda at, k: F.least(F.coalesce(F.get(found, k + 1) - at, F.lit(PHRASE_WORDS)), F.lit(PHRASE_WORDS)))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda phrase, at: F.struct(phrase.alias("phrase"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(_let(placed, starts), covered)).otherwise(F.lit(0).cast("long"))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) > PHRASE_WORDS, _let(_let(hashed, phrases), count)).otherwise(F.lit(0).cast("long"))


def measure(documents: DataFrame) -> DataFrame:
    """Signals of ``documents`` (doc_id, text, lang, source), without their texts.

    Returns ``doc_id``, ``lang``, ``source``, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``base_failed`` (too short or too repetitive for any source) and the
    signals in ``SIGNALS``.  Null counts as an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    counted = documents.select(
        "doc_id", "lang", "source",
        (F.length(text) - F.regexp_count(text, F.lit(_SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        _let(lines, lambda all_lines: F.struct(F.size(all_lines).alias("n"), _let(
            F.filter(all_lines, lambda line: line.rlike(_WORD)), lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("_lines"),
        _let(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lambda words: F.struct(
            F.size(words).alias("n"), repeated_words(words).alias("repeated"))).alias("_words"))
    n = F.greatest(F.col("_words.n"), F.lit(1))
    base_failed = (F.col("_words.n") < MIN_WORDS) | (100 * F.col("_words.repeated") > MAX_REPEATED_PERCENT * F.col("_words.n"))
    return counted.select(
        "doc_id", "lang", "source", F.col("_words.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.col("_lines.repeated").cast("long").alias("n_dup_lines"), F.col("_words.repeated").alias("n_repeat_words"),
        base_failed.alias("base_failed"), (F.col("word_chars") / n).alias("word_length"),
        (F.col("n_symbols") / n).alias("symbol_share"), (F.col("_lines.repeated") / F.col("_lines.n")).alias("line_share"))


def learn_limits(measured: DataFrame) -> DataFrame:
    """Usual value of each signal and the distance from it that passes, for every ``lang`` and ``source``.

    Documents that fail everywhere don't count.  Sketches are built where the rows are and
    merged, so a source that holds most of the corpus is never gathered in one task.
    """
    groups = cut_lineage(measured.groupBy("lang", "source").agg(
        F.count_if(~F.col("base_failed")).alias("n"),
        *(F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(s)), F.lit(SKETCH_SIZE)).alias(s) for s in SIGNALS)))
    merged = [F.sum("n").alias("lang_n"), *(F.kll_merge_agg_double(s, F.lit(SKETCH_SIZE)).alias(f"lang_{s}") for s in SIGNALS)]
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(*merged)
    corpus = groups.agg(*merged).first()

    def limits(signal: str) -> list[Column]:
        sketch = (F.when(F.col("n") >= MIN_DOCUMENTS, F.col(signal)).when(F.col("lang_n") >= MIN_DOCUMENTS, F.col(f"lang_{signal}"))
                   .otherwise(F.lit(corpus[f"lang_{signal}"] if corpus["lang_n"] else None).cast("binary")))
        low, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.1, 0.5))
        return [middle.alias(f"{signal}_usual"), (SPREADS * (middle - low) + SIGNALS[signal][0]).alias(f"{signal}_reach")]

    return (groups.join(languages, groups["lang"].eqNullSafe(languages["_lang"]))
            .select("lang", "source", *(limit for s in SIGNALS for limit in limits(s))))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``failed``, the signals too far from what is usual, and ``kept`` to measured documents.

    A document is kept if it passes everywhere and no signal failed.  A language and source
    without limits has no rules of its own.
    """
    def fails(signal: str) -> Column:
        away = F.col(signal) - F.col(f"{signal}_usual")
        scatter = F.sqrt(F.greatest(F.lit(1.0), STEADY_WORDS / F.greatest("n_words", F.lit(1))))
        return (F.abs(away) if SIGNALS[signal][1] else away) > F.col(f"{signal}_reach") * scatter

    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = measured.join(limits, measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"]), "left")
    failed = F.array_compact(F.array(*(F.when(fails(signal), F.lit(signal)) for signal in SIGNALS)))
    return (joined.withColumn("failed", failed).withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
            .select(*measured.columns, "failed", "kept"))


def apply_rules(documents: DataFrame) -> DataFrame:
    """Measure ``documents`` (doc_id, text, lang, source) and judge them by limits learned from all of them.

    Returns a row for each row, with the columns of ``measure``, ``failed`` and ``kept``.  Null
    and empty texts have no words and are not kept.  Rows without a language or source form a
    group of their own, repeated rows are judged alike, other columns are ignored, and an
    empty table gives an empty result.
    """
    measured = cut_lineage(measure(documents))
    return judge(measured, learn_limits(measured))
