"""Language model of word classes, trained on the corpus it scores.

A word's probability is that of its class after the words before it, times that
of the word within its class.  The class is predicted by a maximum-entropy
model with hashed features: the word before (an n-gram feature), the class of
the word before that (a skip feature), and both their classes together.  Its
weights are fitted by gradient updates that are summed over the cluster.  Within
a class, words go by their smoothed counts, so the vocabulary is open.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsforge.llm.text import bounded, lowered_words
from oddsforge.session import work_root

#: The token that closes every text, and the context before its first word.
END = b""
#: Most words whose counts every executor gets; the counts of all others are joined.
FREQUENT = 131_072
#: Longest such word, in bytes.
FREQUENT_BYTES = 64
#: Added to every word's count.
UNSEEN = 0.1

#: Word classes, the last one for ``END``, and hash buckets of the words in a class.
CLASSES, BUCKETS = 32, 32
WORD_CODES = CLASSES * BUCKETS
#: Frequent words that the classes are made from, rounds of that, and hashed pairs of letters.
CLASS_WORDS, CLASS_ROUNDS, LETTER_PAIRS = 20_000, 20, 1024
#: Words spelled at once: few enough for their letters' weights to stay in a processor's cache.
SPELLED = 1_000
#: Gradient updates, and the tasks that share one.
UPDATES, GRADIENT_TASKS = 15, 8


def letter_pairs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed pairs of neighbouring bytes of all words, borders included, and where each word's begin."""
    data = np.frombuffer(b"\n" + b"\n".join(words) + b"\n", np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return (data[:-1] * 37 + data[1:]) % LETTER_PAIRS, np.cumsum(sizes) - sizes


def class_letters(words: list[bytes]) -> np.ndarray:
    """Log-probability of letter pairs in each class, for classes of words that are spelled alike.

    Words are dealt out, then each moves to the class that spells it best, round after round.
    """
    pairs, starts = letter_pairs(words)
    owner = np.repeat(np.arange(len(words)), np.diff(starts, append=len(pairs)))
    kind = np.fromiter((crc32(w[-3:]) % (CLASSES - 1) for w in words), np.int64, len(words))
    for _ in range(CLASS_ROUNDS):
        counts = np.bincount(kind[owner] * LETTER_PAIRS + pairs, minlength=(CLASSES - 1) * LETTER_PAIRS)
        counts = counts.reshape(CLASSES - 1, LETTER_PAIRS) + 0.1
        letters = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
        kind = np.add.reduceat(letters[pairs], starts).argmax(axis=1)
    return letters


def word_codes(words: list[bytes], letters: np.ndarray) -> np.ndarray:
    """Class and bucket of each word in one number: ``class * BUCKETS + bucket``."""
    out = []
    for i in range(0, len(words), SPELLED):
        part = words[i:i + SPELLED]
        pairs, starts = letter_pairs(part)
        kind = np.add.reduceat(letters[pairs], starts).argmax(axis=1)
        kind[np.fromiter((not w for w in part), bool, len(part))] = CLASSES - 1
        out.append(kind * BUCKETS + np.fromiter(map(crc32, part), np.int64, len(part)) % BUCKETS)
    return np.concatenate([np.zeros(0, np.int64), *out])


@dataclass
class Vocabulary:
    """The frequent words with their counts, and the spelling of the classes."""

    number: dict[bytes, int]
    counts: np.ndarray
    letters: np.ndarray
    codes: np.ndarray

    def read(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """All tokens of a batch: numbers (-1 if not frequent), codes, tokens per text, and the other words."""
        split = [lowered_words(x) for x in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split)) + 1
        tokens = [w for words in split for w in (*words, END)]
        number = np.fromiter(map(self.number.get, tokens, repeat(-1)), np.int64, len(tokens))
        rare = [tokens[i] for i in np.flatnonzero(number < 0)]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(rare))}
        codes = self.codes[number]
        if rare:
            codes[number < 0] = word_codes([*distinct], self.letters)[np.fromiter(map(distinct.get, rare), np.int64)]
        return number, codes, sizes, rare


def contexts(codes: np.ndarray) -> np.ndarray:
    """For each token: the code of the one before and the class of the one before that; nothing crosses ``END``."""
    end = (CLASSES - 1) * BUCKETS
    before = np.concatenate([[end], codes[:-1]])
    skipped = np.concatenate([[end], before[:-1]])
    skipped = np.where(before // BUCKETS == CLASSES - 1, end, skipped)
    return before * CLASSES + skipped // BUCKETS


def features(context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the weights that are active in each context."""
    code, skipped = context // CLASSES, context % CLASSES
    return code, WORD_CODES + skipped, WORD_CODES + CLASSES + code // BUCKETS * CLASSES + skipped


FEATURES = WORD_CODES + CLASSES + CLASSES * CLASSES


def class_log_odds(context: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Natural log-probability of every class in each context."""
    total = sum(weights[f] for f in features(context))
    total = total - total.max(axis=1, keepdims=True)
    return total - np.log(np.exp(total).sum(axis=1, keepdims=True))


def fit_weights(cells: DataFrame) -> np.ndarray:
    """Weights from ``cells``: how often each class (``kind``) followed each ``context``.

    Every update sums the gradients of all tasks; a weight moves by its gradient
    over the expected count, at most by 1, shared among the active features.
    """
    context = cells.sparkSession.sparkContext
    dealt = cells.repartition(GRADIENT_TASKS, "context").checkpoint()
    weights = np.zeros((FEATURES, CLASSES))
    for _ in range(UPDATES):
        sent = context.broadcast(weights)

        def gradient(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            rows = pd.concat([pd.DataFrame({"context": [], "kind": [], "n": []}, dtype="int64"), *batches])
            seen, place = np.unique(rows["context"].to_numpy(), return_inverse=True)
            actual = np.zeros((len(seen), CLASSES))
            np.add.at(actual, (place, rows["kind"].to_numpy()), rows["n"].to_numpy())
            expected = np.exp(class_log_odds(seen, sent.value)) * actual.sum(axis=1, keepdims=True) if len(seen) else actual
            sums = np.zeros((2, FEATURES, CLASSES))
            for f in features(seen):
                np.add.at(sums[0], f, actual - expected)
                np.add.at(sums[1], f, expected)
            sums = sums.reshape(2, -1)
            cell = np.flatnonzero(sums[1])
            yield pd.DataFrame({"cell": cell, "change": sums[0, cell], "expected": sums[1, cell]})

        # At most one row per weight, however many tasks there are.
        total = (dealt.mapInPandas(gradient, "cell int, change double, expected double").groupBy("cell")
                 .agg(F.sum("change").alias("change"), F.sum("expected").alias("expected")).toPandas())
        step = np.clip(total["change"] / (total["expected"] + 1), -1, 1) / 3
        weights = weights.copy()
        weights.ravel()[total["cell"]] += step
        sent.unpersist()
    return weights


def held_out(key: Column) -> Column:
    """True for a tenth of the keys, by checksum; those rows are scored but not learned from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def frequent_words(counts: DataFrame) -> pd.DataFrame:
    """The most frequent words and their counts, ``FREQUENT`` at most.

    Words are tallied by the size of their count, in eighths of a power of two,
    and taken from the top as long as a whole size fits.
    """
    size = F.floor(8 * F.log2("n")).cast("int")
    short = counts.filter(F.octet_length("word") <= FREQUENT_BYTES).withColumn("size", size)
    sizes = short.groupBy("size").count().toPandas().sort_values("size", ascending=False)
    fits = sizes.loc[sizes["count"].cumsum() <= FREQUENT, "size"]
    least = int(fits.min()) if len(fits) else 1 << 20
    found = short.filter(F.col("size") >= least).select("word", "n").toPandas()
    return found.assign(word=found["word"].map(bytes)).sort_values(["n", "word"], ascending=[False, True])


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of all texts that aren't held out.

    Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    log10 probabilities of the whole text by smoothed word counts alone, and by
    the model.  Every text ends with one more token, so NULL and empty texts
    have one.  Words never seen in training have a small probability of their own.

    Repeated rows are scored alike, and each counts in training; a row without a
    key is learned from.  An empty table gives an empty result; other columns
    are left out.
    """
    work_root(docs.sparkSession)
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), held_out(F.col(key)).alias("held_out"))
    learned = rows.filter("NOT held_out").select("text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(chain.from_iterable(lowered_words(x) for x in batch["text"]))
            seen[END] += len(batch)
            yield pd.DataFrame({"word": [*seen], "n": [*seen.values()]})

    counts = learned.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    frequent = frequent_words(counts)
    words = [*frequent["word"]] or [END]
    letters = class_letters([w for w in words if w][:CLASS_WORDS] or [b"?"])
    vocabulary = spark.sparkContext.broadcast(Vocabulary(
        {w: i for i, w in enumerate(words)} if len(frequent) else {}, np.append(frequent["n"].to_numpy(), 0), letters,
        word_codes(words, letters)))

    def classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kind = word_codes([*map(bytes, batch["word"])], vocabulary.value.letters) // BUCKETS
            size = np.bincount(kind, minlength=CLASSES)
            yield pd.DataFrame({"kind": range(CLASSES), "words": size,
                                "n": np.bincount(kind, batch["n"], minlength=CLASSES).astype(np.int64)})

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(WORD_CODES * CLASSES * CLASSES, np.int64)
        for batch in bounded(batches):
            codes = vocabulary.value.read(batch["text"])[1]
            total += np.bincount(contexts(codes) * CLASSES + codes // BUCKETS, minlength=len(total))
        cell = np.flatnonzero(total)
        yield pd.DataFrame({"context": cell // CLASSES, "kind": cell % CLASSES, "n": total[cell]})

    kinds = (counts.mapInPandas(classes, "kind int, words long, n long").groupBy("kind")
             .agg(F.sum("words").alias("words"), F.sum("n").alias("n")).toPandas().set_index("kind")
             .reindex(range(CLASSES), fill_value=0))
    cells = (learned.mapInPandas(follow, "context int, kind int, n long").groupBy("context", "kind")
             .agg(F.sum("n").alias("n")))
    weights = fit_weights(cells)
    train_tokens = int(kinds["n"].sum())
    every = train_tokens + UNSEEN * (int(kinds["words"].sum()) + 1)
    within = (kinds["n"] + UNSEEN * (kinds["words"] + 1)).to_numpy()
    gain = class_log_odds(np.arange(WORD_CODES * CLASSES), weights) / np.log(10) + np.log10(every / within)
    gains = spark.sparkContext.broadcast(gain.astype(np.float32))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        base = np.append(np.log10((known.counts[:-1] + UNSEEN) / every), 0.0)
        for batch in bounded(batches):
            number, codes, sizes, rare = known.read(batch["text"])
            starts = np.cumsum(sizes) - sizes
            more = gains.value[contexts(codes), codes // BUCKETS].astype(np.float64)
            other = np.add.reduceat((number < 0).astype(np.int64), starts)
            ends = np.cumsum(other).tolist()
            yield pd.DataFrame({
                "key": batch["key"], "held_out": batch["held_out"], "n_tokens": sizes, "n_frequent": sizes - other,
                "frequent_score": np.add.reduceat(base[number], starts), "gain": np.add.reduceat(more, starts),
                "others": [rare[a:b] for a, b in zip([0, *ends], ends, strict=False)]})

    kind = dict(rows.dtypes)["key"]
    read = rows.mapInPandas(score, f"key {kind}, held_out boolean, n_tokens long, n_frequent long, "
                                   "frequent_score double, gain double, others array<binary>")
    read = read.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    others = read.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
    others = others.groupBy("row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + UNSEEN) / every)).alias("others_score"), F.count("n").alias("n_others"))
    base_score = F.col("frequent_score") + F.coalesce("others_score", F.lit(0.0))
    return (read.join(others, "row", "left")
            .select(F.col("key").alias(key), "held_out", "n_tokens",
                    (F.col("n_frequent") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
                    F.lit(train_tokens).cast("bigint").alias("train_tokens"), base_score.alias("base_score"),
                    (base_score + F.col("gain")).alias("score")))
