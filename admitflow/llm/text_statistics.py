"""Statistics of a text as column expressions, for rules about its quality."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
REPEAT_WORDS = 5

# Shares that rules may test, each from 0 to 1 except the first two.
FEATURES = [
    "words", "word_length", "symbol_share", "repeated_line_share", "repeated_word_share", "distinct_share", "capital_share",
]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_GAP), "")


def _repeated_words(words: Column) -> Column:
    """Words inside ``REPEAT_WORDS``-word windows that occur twice or more in the text."""
    size = REPEAT_WORDS
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])
    )

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(pairs: Column) -> Column:
            same = F.filter(
                pairs,
                lambda p, k: (F.get(pairs, k - 1)["h"] == p["h"]) | (F.get(pairs, k + 1)["h"] == p["h"]),
            )
            start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
            return F.aggregate(
                F.sort_array(F.transform(same, lambda p: p["i"])),
                start,
                lambda seen, i: F.struct(
                    (seen["n"] + i + size - F.greatest(i, seen["end"])).alias("n"), (i + size).alias("end")
                ),
                lambda seen: seen["n"],
            )

        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(ordered, count)).otherwise(F.lit(0).cast("long"))

    return F.when(F.size(words) > size, let(hashes, covered)).otherwise(F.lit(0).cast("long"))


def statistics(text: Column) -> Column:
    """A struct of counts and of the ``FEATURES`` for one text; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long")

    def count(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbols.alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("kinds"))).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.array_distinct(words)).alias("kinds"),
            F.size(F.filter(words, lambda w: (w == F.upper(w)) & (w != F.lower(w)))).alias("capitals"),
        )

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(part / F.when(whole > 0, whole), F.lit(0.0)).cast("double")

    return let(
        let(words_of(text), count),
        lambda c: F.struct(
            c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
            (c["lines"]["all"] - c["lines"]["kinds"]).cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            c["n_words"].cast("double").alias("words"),
            share(c["word_chars"], c["n_words"]).alias("word_length"),
            share(c["n_symbols"], c["word_chars"]).alias("symbol_share"),
            share(c["lines"]["all"] - c["lines"]["kinds"], c["lines"]["all"]).alias("repeated_line_share"),
            share(c["n_repeat_words"], c["n_words"]).alias("repeated_word_share"),
            share(c["kinds"], c["n_words"]).alias("distinct_share"),
            share(c["capitals"], c["n_words"]).alias("capital_share"),
        ),
    )


def labelled_statistics(
    docs: DataFrame, labels: DataFrame, most: int, id_col: str, text_col: str, label_col: str
) -> DataFrame:
    """Statistics and ``label`` of about ``most`` labelled texts, chosen by a hash of their ids."""
    labels = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    share = int(min(1.0, most / max(1, labels.count())) * (1 << 20))
    chosen = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share)
    chosen = chosen.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # About ``most`` rows of two numbers: small enough for every task.
    return texts.join(F.broadcast(chosen), "id").select("id", "label", statistics(F.col("text")).alias("s")).select("id", "label", "s.*")
