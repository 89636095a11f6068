"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a document when a measure of its text exceeds a cutoff. Which cutoff is
safe is decided on labelled documents: within each stratum, the exact binomial tail tells
whether the share of good documents that the cutoff would reject is below the allowed
risk. Cutoffs of one rule are tested from the mildest to the strictest, ending at the first
that fails, which needs no correction; over rules and strata the error level is divided
(Bonferroni). A stratum with too few labels to prove a cutoff keeps its documents.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tributary.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Measures between 0 and about 20, each with its cutoffs from the mildest to the strictest.
CUTOFFS: Mapping[str, Sequence[float]] = {
    "symbol_share": (0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.03),
    "dup_line_share": (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeat_share": (0.45, 0.4, 0.3, 0.2, 0.1, 0.05),
    "mean_word_chars": (20.0, 16.0, 14.0, 12.0, 10.0, 9.0, 8.0),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the same text."""
    windows = let(words, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
        F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))

    def covered(starts: Column) -> Column:
        ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.lit(2**31 - 1)))
        return F.aggregate(F.zip_with(starts, ends, lambda a, b: F.least(b - a, F.lit(3))), F.lit(0), lambda s, n: s + n)

    def starts(hashes: Column, bits: Column, unit: Column) -> Column:
        # A hash's upper bits over its position sort as one number. Neighbours that agree in
        # these bits are then compared by their full hashes.
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))))
        close = lambda a, b: a.bitwiseXOR(b).between(F.lit(0), unit - 1)
        near = lambda o: F.filter(o, lambda x, k: close(x, F.get(o, k - 1)) | close(x, F.get(o, k + 1)))
        place = lambda x: x.bitwiseAND(unit - 1).cast("int")
        full = lambda x: F.get(hashes, place(x))
        same = lambda o: F.filter(o, lambda x, k: (full(x) == full(F.get(o, k - 1))) | (full(x) == full(F.get(o, k + 1))))
        return F.sort_array(F.transform(let(let(ordered, near), same), place))

    def again(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))
        unit = lambda b: F.call_function("shiftleft", F.lit(1).cast("long"), b)
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                .otherwise(let(let(bits, lambda b: let(unit(b), lambda u: starts(hashes, b, u))), covered)))

    return F.when(F.size(words) < 4, 0).otherwise(let(windows, again))


def text_measures(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and base_failed.

    A NULL text counts as an empty one. A line counts as repeated if it has a word and equals an
    earlier line of its text; n_lines counts the lines with a word.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, SPACES, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), 1)
    # The word measures stay one column until both are read, so that words are split once.
    spoken = let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    counted = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds")))
    return (documents.withColumns({"_words": spoken, "_lines": counted, "word_chars": F.length(bare).cast("long"),
                                   "_plain": F.length(F.translate(bare, SYMBOLS, ""))})
            .withColumns({"n_words": F.col("_words.n").cast("long"), "n_symbols": F.col("word_chars") - F.col("_plain"),
                          "n_lines": F.col("_lines.n").cast("long"),
                          "n_dup_lines": (F.col("_lines.n") - F.col("_lines.kinds")).cast("long"),
                          "n_repeat_words": F.col("_words.repeated").cast("long")}).drop("_words", "_lines", "_plain")
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, moved up by eight for full double precision."""
    x = n.cast("double") + 9
    series = ((x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
              - 1 / (1680 * x**7))
    moved = x - 1
    for k in range(2, 9):
        moved = moved * (x - k)
    return series - F.log(moved)


def binomial_tail(k: Column, n: Column, risk: float) -> Column:
    """P(at most ``k`` of ``n``) when each has probability ``risk``, for k below the mean (else 1).

    Summed from the largest term down; terms beyond twelve standard deviations are below the
    precision of a double.
    """
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                  + k * F.log(F.lit(risk)) + (n - k) * F.log(F.lit(1 - risk)))
    steps = F.least(k, F.ceil(12 * F.sqrt(n * risk) + 50)).cast("int")
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(acc: Column, i: Column) -> Column:
        at = k - i + 1
        term = acc["term"] * at / (n - at + 1) * ((1 - risk) / risk)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    summed = F.aggregate(F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>")),
                         start, add, lambda acc: acc["total"])
    return F.when(k >= n * risk, F.lit(1.0)).otherwise(summed)


def with_shares(measured: DataFrame) -> DataFrame:
    ratio = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return measured.withColumns({
        "symbol_share": ratio("n_symbols", "word_chars"), "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_share": ratio("n_repeat_words", "n_words"), "mean_word_chars": ratio("word_chars", "n_words")})


def certified_cutoffs(labelled: DataFrame, risk: float, error: float, cutoffs: Mapping[str, Sequence[float]]) -> DataFrame:
    """The most useful proven cutoff per (stratum, rule), from measured documents with their quality.

    Of the proven cutoffs it is the one that rejects the most bad documents over good ones, and
    the mildest of equals. A rule that rejects no more bad than good ones gets none.
    """
    tests = [F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(float(c)).alias("cutoff"),
                      (F.col(rule) > c).alias("rejects")) for rule, steps in cutoffs.items() for i, c in enumerate(steps)]
    is_good = F.col("quality") == 1
    counted = (labelled.select("stratum", "quality", F.explode(F.array(*tests)).alias("t")).select("stratum", "quality", "t.*")
               .groupBy("stratum", "rule", "step", "cutoff")
               .agg(F.count_if(is_good).alias("n"), F.count_if(is_good & F.col("rejects")).alias("k"),
                    F.count_if(~is_good & F.col("rejects")).alias("caught")))
    strata = F.size(F.collect_set("stratum").over(Window.partitionBy(F.lit(0))))
    level = error / (strata * len(cutoffs))
    milder = Window.partitionBy("stratum", "rule").orderBy("step")
    return (counted.withColumn("_level", level)
            .withColumn("_holds", F.min(binomial_tail(F.col("k"), F.col("n"), risk) <= F.col("_level")).over(milder))
            .where(F.col("_holds") & (F.col("caught") > F.col("k"))).groupBy("stratum", "rule")
            .agg(F.max_by("cutoff", F.struct(F.col("caught") - F.col("k"), "cutoff")).alias("cutoff")))


def judge_quality(documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05,
                  error: float = 0.05, cutoffs: Mapping[str, Sequence[float]] = CUTOFFS) -> DataFrame:
    """Measure every document of (doc_id, text, ...) and say whether it is kept.

    ``labels`` has (doc_id, quality), 1 for good; rows with a NULL are ignored and repeated ones count once.
    Each rule rejects at most ``risk`` of a stratum's good documents, and with probability
    1 - ``error`` this holds for all rules and strata together. A NULL stratum is one of its own.
    Without labels only base_failed rejects. Repeated documents are judged alike.
    """
    narrow = documents.select("doc_id", "text", F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit(""))
                              .alias("stratum"))
    measured = stored(with_shares(text_measures(narrow)).drop("text"), "quality")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = (certified_cutoffs(measured.where(~F.col("base_failed")).join(known, "doc_id"), risk, error, cutoffs)
              .groupBy("stratum").pivot("rule", list(cutoffs)).agg(F.first("cutoff"))
              .select("stratum", *(F.col(r).alias(f"_{r}") for r in cutoffs)))
    rejected = F.lit(False)
    for rule in cutoffs:
        rejected = rejected | F.coalesce(F.col(rule) > F.col(f"_{rule}"), F.lit(False))
    return (measured.join(chosen, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~rejected)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    *cutoffs))
