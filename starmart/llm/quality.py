"""Quality rules whose cutoffs carry a statistical guarantee. Only built-in functions are used.

Each rule is a signal that is high in junk, with a nominal limit. A document's *excess* is the
largest multiple of a limit that it reaches, so one cutoff on the excess sets the cutoffs of all
rules. For every stratum, labelled documents test a fixed grid of cutoffs against the hypothesis
"this rejects too many good documents", with exact binomial p-values. The p-values only grow as the
cutoffs tighten, so they form a fixed testing sequence, and Bonferroni's correction covers the
strata. The guarantee then holds for all certified cutoffs at once, and thus for the chosen one
(Angelopoulos and others, "Learn then Test", 2021). Neither the rules nor the grid are fitted to the
labels, so all of them serve as the holdout.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starmart.functions import complex_literal
from starmart.llm.tasks import (
    KEY_COLUMNS,
    checkpoint,
    key_columns,
    text_or_empty,
    unnest_columns,
    join_results,
    nest_columns,
)
from starmart.llm.texts import WORD_PATTERN
from starmart.operators.lookup import join_lookup_tables

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The nominal upper limit of each signal.
METRIC_LIMITS = {
    "symbols_per_word": 0.1,
    "duplicate_line_share": 0.3,
    "repeated_word_share": 0.3,
    "capital_share": 0.2,
    "mean_word_length": 10.0,
}
# The multiples of the limits that are tested, from a quarter to 64.
CANDIDATE_CUTOFFS = [2 ** (step / 4) for step in range(-8, 25)]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW_WORDS = 3


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Measure every whole text and decide whether it is ``kept``.

    ``base_failed`` documents never are: they have under 50 words, as null and empty texts do, or
    over half of their words lie in repeated 3-word windows. The others are kept unless their
    ``excess`` is above their stratum's ``cutoff``; see ``choose_cutoffs``. A null stratum is one of
    its own, and a stratum with too few labels has no cutoff.

    The result adds these four columns and the ``COUNTS``. Rows with null or repeated ids are judged
    like all others, other columns are passed on unless they have one of these names, and no rows
    give no rows.
    """
    verdicts, keys = _compute_verdicts(
        documents, labels, stratum, max_false_rejection, confidence
    )
    return join_results(documents, verdicts, keys)


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with no column changed."""
    verdicts, keys = _compute_verdicts(
        documents, labels, stratum, max_false_rejection, confidence
    )
    return unnest_columns(
        nest_columns(documents, *keys).join(
            verdicts.filter(~col("kept")), KEY_COLUMNS, "anti"
        )
    )


def calibrate_cutoffs(
    holdout: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """From rows of ``stratum``, ``excess`` and ``good``, the ``cutoff`` of each stratum.

    With probability ``confidence``, no stratum's cutoff rejects more than ``max_false_rejection``
    of its good documents. Of the cutoffs that are certified so, the one that misjudges the fewest
    rows is chosen, and of ties the middle one. A stratum with none has no row.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie in (0, 1), and confidence in (0.5, 1)"
        )
    grid = complex_literal(CANDIDATE_CUTOFFS, "array<double>")
    good = col("good")
    failed = size(F.filter(grid, lambda cutoff: col("excess") > cutoff)).alias("failed")
    histogram = checkpoint(
        holdout.groupBy("stratum", "good", failed).count(), "holdout"
    )
    n_strata = histogram.select("stratum").distinct().count()

    def total(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    rejected = col("failed") > col("step")
    candidates = histogram.select("*", posexplode(grid).alias("step", "cutoff"))
    tested = candidates.groupBy("stratum", "cutoff").agg(
        total(good).alias("n_good"),
        total(good & rejected).alias("false_rejections"),
        total(good == rejected).alias("mistakes"),
    )
    p_value = binomial_p_value(
        col("false_rejections"), col("n_good"), max_false_rejection
    )
    certified = tested.filter(p_value <= (1 - confidence) / max(n_strata, 1))

    in_stratum = Window.partitionBy("stratum")
    best = certified.withColumn("fewest", F.min("mistakes").over(in_stratum))
    ties = sort_array(collect_list(struct("cutoff", "n_good", "false_rejections")))
    middle = get(ties, (F.count("*") / 2).cast("int")).alias("chosen")
    chosen = (
        best.filter(col("mistakes") == col("fewest")).groupBy("stratum").agg(middle)
    )
    return chosen.select("stratum", "chosen.*")


def binomial_p_value(failures: Column, trials: Column, rate: float) -> Column:
    """The exact chance of at most so many failures at this rate; 1 if that is surely over half."""
    log_odds = math.log(rate / (1 - rate))

    def add_term(sums: Column, k: Column) -> Column:
        term = sums["term"] + log((trials - k + 1) / k) + log_odds
        return struct(term.alias("term"), (sums["total"] + exp(term)).alias("total"))

    none = trials * math.log1p(-rate)
    start = struct(none.alias("term"), exp(none).alias("total"))
    total = aggregate(sequence(lit(1), failures), start, add_term)["total"]
    return (
        when(failures == 0, exp(none))
        .when(failures <= trials * rate, total)
        .otherwise(1.0)
    )


def _compute_verdicts(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str,
    risk: float,
    confidence: float,
) -> tuple[DataFrame, list[Column]]:
    # Structs are equal even if their fields are null.
    in_stratum = struct(col(stratum).alias("value"))
    keys = key_columns(content=struct(text_or_empty(), to_json(in_stratum)))
    texts = documents.select(
        *keys, in_stratum.alias("stratum"), text_or_empty().alias("text")
    )
    measured = checkpoint(_compute_metrics(texts).distinct(), "quality_signals")

    # A document that is labelled both ways counts as good, which is the cautious side.
    known = labels.dropna(subset=["doc_id", "quality"]).groupBy(
        col("doc_id").alias("doc_key")
    )
    goodness = known.agg((F.max("quality") > 0).alias("good"))
    holdout = measured.filter(~col("base_failed")).join(goodness, "doc_key")
    cutoffs = checkpoint(calibrate_cutoffs(holdout, risk, confidence), "cutoffs")
    judged = join_lookup_tables(
        measured, {"stratum": cutoffs.select("stratum", "cutoff")}, row_id=KEY_COLUMNS
    )
    kept = ~col("base_failed") & coalesce(col("excess") <= col("cutoff"), lit(True))
    verdicts = judged.select(
        *KEY_COLUMNS,
        *COUNT_COLUMNS,
        "base_failed",
        kept.alias("kept"),
        "excess",
        "cutoff",
    )
    return verdicts, keys


def _compute_metrics(texts: DataFrame) -> DataFrame:
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_ascii_matches(_SYMBOL_PATTERN),
        "n_capitals": _count_ascii_matches("[A-Z]"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    counted = texts.withColumns({"words": words, "lines": lines}).select(
        *KEY_COLUMNS,
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    signals = {
        "symbols_per_word": try_divide("n_symbols", "n_words"),
        "duplicate_line_share": try_divide("n_dup_lines", "n_lines"),
        "repeated_word_share": try_divide("n_repeat_words", "n_words"),
        "capital_share": try_divide("n_capitals", "word_chars"),
        "mean_word_length": try_divide("word_chars", "n_words"),
    }
    excess = greatest(*(signals[name] / limit for name, limit in METRIC_LIMITS.items()))
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | repetitive
    return counted.select(
        *KEY_COLUMNS,
        "stratum",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        excess.alias("excess"),
    )


def _count_ascii_matches(character_class: str) -> Column:
    return octet_length("text") - octet_length(
        regexp_replace("text", character_class, "")
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has twice, found without leaving the row.

    Sorting 32-bit hashes, each with its position below it, leaves few windows to compare exactly.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_REPEAT_WINDOW_WORDS)]

    def hashed(start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), 32).bitwiseOR(start.cast("long"))

    def spelled(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def cover(done: Column, start: Column) -> Column:
        new = least(
            start + _REPEAT_WINDOW_WORDS - done["end"], lit(_REPEAT_WINDOW_WORDS)
        )
        return struct(
            (start + _REPEAT_WINDOW_WORDS).alias("end"),
            (done["words"] + new).alias("words"),
        )

    codes = transform(sequence(lit(0), size(words) - _REPEAT_WINDOW_WORDS), hashed)
    suspects = transform(
        _find_duplicate_items(codes, lambda code: shiftright(code, 32)), spelled
    )
    starts = sort_array(
        _find_duplicate_items(suspects, lambda suspect: suspect["words"])["start"]
    )
    covered = aggregate(
        starts, struct(lit(0).alias("end"), lit(0).alias("words")), cover
    )
    return when(size(words) > _REPEAT_WINDOW_WORDS, covered["words"]).otherwise(0)


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key occurs again. Sorting must bring equal keys together."""

    def beside_an_equal(ordered: Column) -> Column:
        def matches(item: Column, place: Column) -> Column:
            return key(item).isin(
                key(get(ordered, place - 1)), key(get(ordered, place + 1))
            )

        return F.filter(ordered, matches)

    # As a lambda's argument the sorted array is computed once, not once per item.
    return transform(array(sort_array(items)), beside_an_equal)[0]
