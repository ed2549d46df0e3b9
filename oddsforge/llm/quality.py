"""Quality rules from word statistics and a hashed n-gram likelihood ratio, in DataFrame functions only."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that words and word pairs are hashed to.
BUCKETS = 16_384
#: Draws the ratio of rarely seen buckets towards even: added to both the trusted count and the expected one.
SMOOTHING = 5.0
#: Least mean log-likelihood ratio of a kept text, in nats per n-gram.
LEAST_RATIO = -0.1
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

BLANKS, BLANK_CHARS = r"[ \t-\r]+", " \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once for each row.

    Written out inside another function's lambda, it would be computed again for each element.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def words_of(text: Column) -> Column:
    """Words between ASCII white space; an empty array for NULL."""
    inside = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANK_CHARS))
    return F.when(inside == "", F.array().cast("array<string>")).otherwise(F.split(inside, BLANKS))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def doubled(hashes: Column, width: int) -> Column:
    """Hashes of all runs of ``2 * width`` words from those of all runs of ``width`` words."""
    return let(hashes, lambda x: F.transform(F.slice(x, 1, F.greatest(F.size(x) - width, F.lit(0))),
                                             lambda h, i: F.xxhash64(h, F.get(x, i + width))))


def covered_words(windows: Column, width: int = WINDOW_WORDS) -> Column:
    """Number of words covered by windows whose hash is not unique in ``windows``."""

    def starts(ordered: Column) -> Column:
        def repeated(x: Column, j: Column) -> Column:
            return ((j > 0) & (F.get(ordered, j - 1)["h"] == x["h"])) | F.coalesce(
                F.get(ordered, j + 1)["h"] == x["h"], F.lit(False))

        return F.array_sort(F.transform(F.filter(ordered, repeated), lambda x: x["i"]))

    def covered(found: Column) -> Column:
        state = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(found, state, lambda s, i: F.struct(
            (s["n"] + i + width - F.greatest(s["end"], i)).alias("n"), (i + width).alias("end")), lambda s: s["n"])

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")).otherwise(
        covered(let(ordered, starts)))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id") -> list[float]:
    """Log-likelihood ratio of each bucket: trusted texts against all texts.

    ``trusted`` holds the keys of trusted rows and is broadcast, so the caller
    bounds it.  Every text of ``docs`` counts for the raw side.  The result has
    ``BUCKETS`` numbers, whatever the size of the input.
    """
    marked = docs.join(F.broadcast(trusted.select(F.col(key).alias("__good")).distinct()),
                       F.col(key) == F.col("__good"), "left")
    grams = let(word_hashes(words_of(F.col(text))), lambda one: F.concat(one, doubled(one, 1)))
    grams = marked.select(F.explode(grams).alias("gram"), F.col("__good").isNotNull().cast("bigint").alias("good"))
    grams = grams.withColumn("bucket", F.pmod("gram", F.lit(BUCKETS)).cast("int"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good")).collect()
    share = sum(r["good"] for r in counts) / max(1, sum(r["n"] for r in counts))
    ratios = [0.0] * BUCKETS
    for r in counts if share else []:
        ratios[r["bucket"]] = math.log((r["good"] + SMOOTHING) / (r["n"] * share + SMOOTHING))
    return ratios


def mean_log_ratio(words: Column, pairs: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a text per n-gram, from the hashes of its words and word pairs; 0 without words."""
    # One string constant, turned into an array once when the query is planned.
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")

    def total(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda s, h: s + F.get(table, F.pmod(h, F.lit(BUCKETS)).cast("int")))

    return F.coalesce(F.try_divide(total(words) + total(pairs), F.size(words) + F.size(pairs)), F.lit(0.0))


def text_quality(text: Column, ratios: list[float]) -> Column:
    """Word statistics and verdict of a text in one struct, so that each text is worked through once."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANK_CHARS)) != "")

    def measured(words: Column, one: Column, two: Column) -> Column:
        numbers = {
            "n_words": F.size(words), "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.char_length(whole) - F.char_length(F.regexp_replace(whole, r"[#*$%&|<>]+", "")),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": let(doubled(doubled(two, 2), 4), covered_words)}
        return F.struct(*[v.cast("bigint").alias(k) for k, v in numbers.items()],
                        mean_log_ratio(one, two, ratios).alias("log_ratio"))

    def judged(x: Column) -> Column:
        failed = (x["n_words"] < LEAST_WORDS) | (100 * x["n_repeat_words"] > MOST_REPEATED_PERCENT * x["n_words"])
        return F.struct(*[x[k].alias(k) for k in MEASURES], failed.alias("base_failed"),
                        (~failed & (x["log_ratio"] >= LEAST_RATIO)).alias("kept"))

    return let(let(words_of(text), lambda words: let(word_hashes(words), lambda one: let(
        doubled(one, 1), lambda two: measured(words, one, two)))), judged)


def quality(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``quality`` to every row: a struct of word statistics, ``log_ratio``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``LEAST_WORDS`` words or when
    over ``MOST_REPEATED_PERCENT`` percent of its words lie in repeated windows.
    Of the others, those with a ``log_ratio`` of at least ``LEAST_RATIO`` are kept.

    NULL and empty texts have no words and fail.  Rows don't depend on each
    other, so repeated rows get equal results and an empty table stays empty.
    An input column ``quality`` is replaced.
    """
    return docs.withColumn("quality", text_quality(F.col(text), ratios))


def trusted_keys(labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Keys of texts labelled good and not toxic; the ``most`` first ones in hash order if there are more."""
    good = labels.filter("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
